WITH m AS (
  SELECT DISTINCT user_id, date_trunc('month', transaction_time)::DATE AS month FROM account_transactions WHERE transaction_time IS NOT NULL
), f AS (SELECT user_id, min(month) AS first_month FROM m GROUP BY user_id),
c AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m),
b AS (SELECT m.*, f.first_month, p.user_id IS NOT NULL AS before FROM m JOIN f USING (user_id)
      LEFT JOIN m p ON p.user_id = m.user_id AND p.month = m.month - INTERVAL 1 MONTH),
lost AS (SELECT (m.month + INTERVAL 1 MONTH)::DATE AS month, count(*) AS n FROM m
         WHERE NOT EXISTS (SELECT 1 FROM m q WHERE q.user_id = m.user_id AND q.month = m.month + INTERVAL 1 MONTH) GROUP BY 1)
SELECT c.month, count(b.user_id), count(*) FILTER (b.first_month = b.month), count(*) FILTER (b.before),
       count(*) FILTER (NOT b.before AND b.first_month < b.month), coalesce(any_value(lost.n), 0)
FROM c LEFT JOIN b ON b.month = c.month LEFT JOIN lost ON lost.month = c.month GROUP BY c.month
