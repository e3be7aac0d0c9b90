-- Funnel measures by event month.
SELECT CAST(date_trunc('month', event_time) AS DATE) AS event_month,
       CAST(count(*) AS BIGINT) AS fct_funnel_steps_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS fct_funnel_users_in_step,
       CAST(count(DISTINCT CASE WHEN step_name = 'VIEWED_SIGNUP' THEN user_id END) AS BIGINT) AS fct_funnel_viewed_signup_users,
       CAST(count(DISTINCT CASE WHEN step_name = 'STARTED_REGISTRATION' THEN user_id END) AS BIGINT) AS fct_funnel_started_registration_users,
       CAST(count(DISTINCT CASE WHEN step_name = 'KYC_COMPLETED' THEN user_id END) AS BIGINT) AS fct_funnel_kyc_completed_users,
       CAST(count(DISTINCT CASE WHEN step_name = 'CARD_ACTIVATED' THEN user_id END) AS BIGINT) AS fct_funnel_card_activated_users,
       CAST(count(DISTINCT CASE WHEN step_name = 'FIRST_TOPUP' THEN user_id END) AS BIGINT) AS fct_funnel_first_topup_users
FROM funnel_events GROUP BY 1
