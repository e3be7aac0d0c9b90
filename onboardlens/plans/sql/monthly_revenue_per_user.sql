-- Spend per active user per month.
SELECT CAST(date_trunc('month', transaction_time) AS DATE) AS transaction_month,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_users,
       coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0) AS total_amount_eur,
       coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0)
           / count(DISTINCT user_id) AS arpu
FROM account_transactions WHERE transaction_time IS NOT NULL GROUP BY 1
