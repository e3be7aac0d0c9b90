-- Type shares for new (first 30 days) versus mature users.
WITH t AS (
    SELECT CASE WHEN date_diff('microsecond', u.signup_at, x.transaction_time) < 30 * 24 * 3.6e9
                THEN 'new' ELSE 'mature' END AS tenure, x.transaction_type
    FROM account_transactions x JOIN app_users u ON x.user_id = u.user_id
    WHERE x.transaction_time IS NOT NULL AND x.transaction_type IS NOT NULL AND u.signup_at IS NOT NULL)
SELECT tenure, transaction_type, CAST(count(*) AS BIGINT) AS transactions,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY tenure) AS pct
FROM t GROUP BY 1, 2
