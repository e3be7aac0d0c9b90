-- Monthly active users per user country.
SELECT u.country, CAST(date_trunc('month', t.transaction_time) AS DATE) AS transaction_month,
       CAST(count(DISTINCT t.user_id) AS BIGINT) AS active_users
FROM account_transactions t JOIN app_users u ON t.user_id = u.user_id
WHERE t.transaction_time IS NOT NULL AND u.country IS NOT NULL GROUP BY 1, 2
