-- Users explore by sign-up month; each fact is summed per user before joining.
WITH tx AS (SELECT user_id, count(*) AS n, sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END) AS s,
                   count(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END) AS k
            FROM account_transactions GROUP BY user_id),
fn AS (SELECT user_id, count(*) AS n FROM funnel_events GROUP BY user_id)
SELECT CAST(date_trunc('month', d.signup_at) AS DATE) AS signup_month,
       CAST(count(*) AS BIGINT) AS dim_users_users_count,
       CAST(count_if(coalesce(d.has_card_activated, false)) AS BIGINT) AS dim_users_card_activated_users,
       CAST(coalesce(sum(tx.n), 0) AS BIGINT) AS fct_transactions_transactions_count,
       coalesce(sum(tx.s), 0.0) AS fct_transactions_total_amount_eur,
       sum(tx.s) / nullif(sum(tx.k), 0) AS fct_transactions_avg_transaction_amount_eur,
       CAST(coalesce(sum(fn.n), 0) AS BIGINT) AS fct_funnel_steps_count,
       CAST(count(fn.user_id) AS BIGINT) AS fct_funnel_users_in_step
FROM dim_users d LEFT JOIN tx ON tx.user_id = d.user_id LEFT JOIN fn ON fn.user_id = d.user_id
GROUP BY 1
