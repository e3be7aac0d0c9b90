-- Transactions and spend per hour of day.
SELECT CAST(hour(transaction_time) AS INTEGER) AS transaction_hour,
       CAST(count(*) AS BIGINT) AS fct_transactions_transactions_count,
       coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0) AS fct_transactions_total_amount_eur,
       avg(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END) AS fct_transactions_avg_transaction_amount_eur
FROM account_transactions GROUP BY 1
