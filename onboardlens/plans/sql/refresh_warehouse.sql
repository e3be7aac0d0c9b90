-- Rows written per warehouse table.
SELECT 'dim_users' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL SELECT 'fct_transactions', CAST(count(*) AS BIGINT) FROM account_transactions
UNION ALL SELECT 'fct_funnel', CAST(count(*) AS BIGINT) FROM funnel_events
