-- Transactions and spend per category in one-hour windows of transaction time.
SELECT date_trunc('hour', transaction_time) AS window_start,
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end, category,
       CAST(count(*) AS BIGINT) AS transactions,
       coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0) AS total_amount_eur
FROM account_transactions WHERE transaction_time IS NOT NULL GROUP BY 1, 2, 3
