-- Exact repeated rows per raw table.
SELECT 'app_users' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count_if(n >= 2) AS BIGINT) AS repeated_groups FROM (SELECT count(*) AS n FROM app_users GROUP BY user_id, signup_at, country, device, marketing_channel)
UNION ALL SELECT 'kyc_checks' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count_if(n >= 2) AS BIGINT) AS repeated_groups FROM (SELECT count(*) AS n FROM kyc_checks GROUP BY user_id, kyc_started_at, kyc_completed_at, kyc_status)
UNION ALL SELECT 'card_activations' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count_if(n >= 2) AS BIGINT) AS repeated_groups FROM (SELECT count(*) AS n FROM card_activations GROUP BY user_id, card_activated_at, card_type)
UNION ALL SELECT 'account_transactions' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count_if(n >= 2) AS BIGINT) AS repeated_groups FROM (SELECT count(*) AS n FROM account_transactions GROUP BY user_id, transaction_time, amount_eur, category, merchant_country, transaction_type)
UNION ALL SELECT 'funnel_events' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows, CAST(count_if(n >= 2) AS BIGINT) AS repeated_groups FROM (SELECT count(*) AS n FROM funnel_events GROUP BY user_id, step_order, step_name, event_time)
