WITH s AS (
  SELECT signup_at AS t, 1 AS kind, user_id, NULL::DOUBLE AS amount FROM app_users
  UNION ALL SELECT transaction_time, 2, user_id, CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END FROM account_transactions
  UNION ALL SELECT event_time, 3, user_id, NULL FROM funnel_events
), g AS (
  SELECT grain, CASE grain WHEN 'date' THEN t::DATE WHEN 'week' THEN date_trunc('week', t)::DATE
                WHEN 'month' THEN date_trunc('month', t)::DATE ELSE date_trunc('year', t)::DATE END AS period_start, kind, user_id, amount
  FROM s, (VALUES ('date'), ('week'), ('month'), ('year')) v(grain) WHERE t IS NOT NULL
), p AS (
  SELECT grain, period_start, count(*) FILTER (kind = 1) AS users, count(*) FILTER (kind = 2) AS tx, coalesce(sum(amount), 0.0) AS total,
         count(DISTINCT user_id) FILTER (kind = 2) AS active, count(*) FILTER (kind = 3) AS steps,
         count(DISTINCT user_id) FILTER (kind = 3) AS in_step
  FROM g GROUP BY ALL
)
SELECT a.grain, a.period_start, a.users, a.tx, a.total, a.active, a.steps, a.in_step, coalesce(b.total, 0.0)
FROM p a LEFT JOIN p b ON a.grain = b.grain AND b.period_start = CASE a.grain
  WHEN 'date' THEN a.period_start - INTERVAL 1 DAY WHEN 'week' THEN a.period_start - INTERVAL 7 DAY
  WHEN 'month' THEN a.period_start - INTERVAL 1 MONTH ELSE a.period_start - INTERVAL 1 YEAR END
