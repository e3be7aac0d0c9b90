-- Rows, NULLs and distinct non-NULL values of every raw column.
SELECT 'app_users' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'signup_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(signup_at) AS BIGINT) AS nulls, CAST(count(DISTINCT signup_at) AS BIGINT) AS distinct_values FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(country) AS BIGINT) AS nulls, CAST(count(DISTINCT country) AS BIGINT) AS distinct_values FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'device' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(device) AS BIGINT) AS nulls, CAST(count(DISTINCT device) AS BIGINT) AS distinct_values FROM app_users
UNION ALL SELECT 'app_users' AS table_name, 'marketing_channel' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(marketing_channel) AS BIGINT) AS nulls, CAST(count(DISTINCT marketing_channel) AS BIGINT) AS distinct_values FROM app_users
UNION ALL SELECT 'kyc_checks' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values FROM kyc_checks
UNION ALL SELECT 'kyc_checks' AS table_name, 'kyc_started_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(kyc_started_at) AS BIGINT) AS nulls, CAST(count(DISTINCT kyc_started_at) AS BIGINT) AS distinct_values FROM kyc_checks
UNION ALL SELECT 'kyc_checks' AS table_name, 'kyc_completed_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(kyc_completed_at) AS BIGINT) AS nulls, CAST(count(DISTINCT kyc_completed_at) AS BIGINT) AS distinct_values FROM kyc_checks
UNION ALL SELECT 'kyc_checks' AS table_name, 'kyc_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(kyc_status) AS BIGINT) AS nulls, CAST(count(DISTINCT kyc_status) AS BIGINT) AS distinct_values FROM kyc_checks
UNION ALL SELECT 'card_activations' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values FROM card_activations
UNION ALL SELECT 'card_activations' AS table_name, 'card_activated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(card_activated_at) AS BIGINT) AS nulls, CAST(count(DISTINCT card_activated_at) AS BIGINT) AS distinct_values FROM card_activations
UNION ALL SELECT 'card_activations' AS table_name, 'card_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(card_type) AS BIGINT) AS nulls, CAST(count(DISTINCT card_type) AS BIGINT) AS distinct_values FROM card_activations
UNION ALL SELECT 'account_transactions' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transaction_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_time) AS BIGINT) AS nulls, CAST(count(DISTINCT transaction_time) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'amount_eur' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(amount_eur) AS BIGINT) AS nulls, CAST(count(DISTINCT amount_eur) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'category' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(category) AS BIGINT) AS nulls, CAST(count(DISTINCT category) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'merchant_country' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(merchant_country) AS BIGINT) AS nulls, CAST(count(DISTINCT merchant_country) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'account_transactions' AS table_name, 'transaction_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(transaction_type) AS BIGINT) AS nulls, CAST(count(DISTINCT transaction_type) AS BIGINT) AS distinct_values FROM account_transactions
UNION ALL SELECT 'funnel_events' AS table_name, 'user_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(user_id) AS BIGINT) AS nulls, CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_values FROM funnel_events
UNION ALL SELECT 'funnel_events' AS table_name, 'step_order' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(step_order) AS BIGINT) AS nulls, CAST(count(DISTINCT step_order) AS BIGINT) AS distinct_values FROM funnel_events
UNION ALL SELECT 'funnel_events' AS table_name, 'step_name' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(step_name) AS BIGINT) AS nulls, CAST(count(DISTINCT step_name) AS BIGINT) AS distinct_values FROM funnel_events
UNION ALL SELECT 'funnel_events' AS table_name, 'event_time' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(event_time) AS BIGINT) AS nulls, CAST(count(DISTINCT event_time) AS BIGINT) AS distinct_values FROM funnel_events
