WITH l AS (SELECT max(transaction_time) AS latest FROM account_transactions),
u AS (
  SELECT user_id, marketing_channel, signup_at, k::INT AS period, signup_at + to_days(30 * k::INT) AS period_end
  FROM app_users, l, range(1, 200) r(k) WHERE signup_at + to_days(30 * k::INT) <= latest
)
SELECT marketing_channel, period, count(DISTINCT u.user_id) AS users, count(DISTINCT t.user_id) AS spenders,
       coalesce(sum(amount_eur) FILTER (NOT isnan(amount_eur)), 0.0) AS total, total / count(DISTINCT u.user_id)
FROM u LEFT JOIN account_transactions t
  ON t.user_id = u.user_id AND t.transaction_time >= u.signup_at AND t.transaction_time < u.period_end
GROUP BY marketing_channel, period
