-- Users with Travel spending by country, their Travel totals and all their funnel rows.
WITH tx AS (SELECT user_id, count(*) AS n,
                   sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END) AS s
            FROM account_transactions WHERE category = 'Travel' GROUP BY user_id),
fn AS (SELECT user_id, count(*) AS n FROM funnel_events GROUP BY user_id)
SELECT d.country, CAST(count(*) AS BIGINT) AS dim_users_users_count,
       CAST(sum(tx.n) AS BIGINT) AS fct_transactions_transactions_count,
       coalesce(sum(tx.s), 0.0) AS fct_transactions_total_amount_eur,
       CAST(coalesce(sum(fn.n), 0) AS BIGINT) AS fct_funnel_steps_count
FROM dim_users d JOIN tx ON tx.user_id = d.user_id LEFT JOIN fn ON fn.user_id = d.user_id
GROUP BY 1
