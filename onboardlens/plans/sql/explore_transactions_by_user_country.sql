-- Transactions explore: spend by week, category and user country.
SELECT CAST(date_trunc('week', t.transaction_time) AS DATE) AS transaction_week, t.category, d.country,
       CAST(count(*) AS BIGINT) AS fct_transactions_transactions_count,
       coalesce(sum(CASE WHEN isnan(t.amount_eur) THEN NULL ELSE t.amount_eur END), 0.0) AS fct_transactions_total_amount_eur,
       avg(CASE WHEN isnan(t.amount_eur) THEN NULL ELSE t.amount_eur END) AS fct_transactions_avg_transaction_amount_eur,
       CAST(count(DISTINCT d.user_id) AS BIGINT) AS dim_users_users_count
FROM account_transactions t LEFT JOIN dim_users d ON t.user_id = d.user_id
GROUP BY 1, 2, 3
