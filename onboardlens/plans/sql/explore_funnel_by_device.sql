-- Funnel explore: events per step by user device.
SELECT f.step_name, d.device, CAST(count(*) AS BIGINT) AS fct_funnel_steps_count,
       CAST(count(DISTINCT f.user_id) AS BIGINT) AS fct_funnel_users_in_step,
       CAST(count(DISTINCT d.user_id) AS BIGINT) AS dim_users_users_count
FROM funnel_events f LEFT JOIN dim_users d ON f.user_id = d.user_id
GROUP BY 1, 2
