-- Distinct users with a transaction per calendar month.
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS transaction_month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users
FROM account_transactions WHERE transaction_time IS NOT NULL GROUP BY 1
