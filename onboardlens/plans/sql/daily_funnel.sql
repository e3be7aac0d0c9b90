-- Distinct users per day and step.
SELECT CAST(event_time AS DATE) AS event_date,
       CAST(count(DISTINCT CASE WHEN step_name = 'VIEWED_SIGNUP' THEN user_id END) AS BIGINT) AS viewed_signup,
       CAST(count(DISTINCT CASE WHEN step_name = 'STARTED_REGISTRATION' THEN user_id END) AS BIGINT) AS started_registration,
       CAST(count(DISTINCT CASE WHEN step_name = 'KYC_COMPLETED' THEN user_id END) AS BIGINT) AS kyc_completed,
       CAST(count(DISTINCT CASE WHEN step_name = 'CARD_ACTIVATED' THEN user_id END) AS BIGINT) AS card_activated,
       CAST(count(DISTINCT CASE WHEN step_name = 'FIRST_TOPUP' THEN user_id END) AS BIGINT) AS first_topup
FROM funnel_events WHERE event_time IS NOT NULL GROUP BY 1
