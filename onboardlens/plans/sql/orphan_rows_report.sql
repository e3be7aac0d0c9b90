-- Rows and distinct ids per source table without a registered user.
SELECT 'kyc_checks' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS orphan_users
FROM kyc_checks WHERE user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'card_activations', CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT)
FROM card_activations WHERE user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'account_transactions', CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT)
FROM account_transactions WHERE user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'funnel_events', CAST(count(*) AS BIGINT), CAST(count(DISTINCT user_id) AS BIGINT)
FROM funnel_events WHERE user_id NOT IN (SELECT user_id FROM app_users)
