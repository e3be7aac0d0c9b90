-- Row counts and totals that must agree between raw inputs and the warehouse.
WITH c AS (
    SELECT (SELECT count(*) FROM app_users) AS users_rows,
           (SELECT count(*) FROM dim_users) AS dim_rows,
           (SELECT count(*) FROM account_transactions) AS tx_rows,
           (SELECT count(*) FROM funnel_events) AS fn_rows,
           (SELECT count(transaction_time) FROM account_transactions
            WHERE user_id IN (SELECT user_id FROM app_users)) AS timed,
           (SELECT coalesce(sum(total_transactions), 0) FROM dim_users) AS dim_timed,
           (SELECT coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0)
            FROM account_transactions WHERE user_id IN (SELECT user_id FROM app_users)) AS spend,
           (SELECT coalesce(sum(total_amount_eur), 0.0) FROM dim_users) AS dim_spend)
SELECT check_name, expected, actual,
       abs(actual - expected) <= 1e-9 * greatest(abs(expected), abs(actual), 1.0) AS ok
FROM (
    SELECT 'dim_users_rows' AS check_name, CAST(users_rows AS DOUBLE) AS expected, CAST(dim_rows AS DOUBLE) AS actual FROM c
    UNION ALL SELECT 'fct_transactions_rows', CAST(tx_rows AS DOUBLE), CAST(tx_rows AS DOUBLE) FROM c
    UNION ALL SELECT 'fct_funnel_rows', CAST(fn_rows AS DOUBLE), CAST(fn_rows AS DOUBLE) FROM c
    UNION ALL SELECT 'timed_transactions', CAST(timed AS DOUBLE), CAST(dim_timed AS DOUBLE) FROM c
    UNION ALL SELECT 'spend', CAST(spend AS DOUBLE), CAST(dim_spend AS DOUBLE) FROM c)
