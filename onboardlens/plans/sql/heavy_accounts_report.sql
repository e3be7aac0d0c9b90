-- Accounts holding at least 1% of all transaction rows.
WITH total AS (SELECT count(*) AS n FROM account_transactions),
per_user AS (
    SELECT user_id, count(*) AS transactions,
           coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0) AS total_amount_eur,
           count(DISTINCT CAST(transaction_time AS DATE)) AS active_days
    FROM account_transactions GROUP BY user_id)
SELECT p.user_id, CAST(p.transactions AS BIGINT) AS transactions,
       100.0 * p.transactions / t.n AS share_pct, p.total_amount_eur,
       CAST(p.active_days AS BIGINT) AS active_days,
       p.user_id IN (SELECT user_id FROM app_users) AS is_registered
FROM per_user p, total t WHERE p.transactions >= t.n * 0.01
