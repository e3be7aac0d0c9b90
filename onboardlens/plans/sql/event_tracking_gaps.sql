WITH r AS (
  SELECT 'VIEWED_SIGNUP' AS step_name, user_id, signup_at AS t FROM app_users WHERE signup_at IS NOT NULL
  UNION SELECT 'KYC_COMPLETED', user_id, kyc_completed_at FROM kyc_checks WHERE kyc_completed_at IS NOT NULL
  UNION SELECT 'CARD_ACTIVATED', user_id, card_activated_at FROM card_activations WHERE card_activated_at IS NOT NULL
), e AS (
  SELECT DISTINCT step_name, user_id, event_time AS t FROM funnel_events
  WHERE event_time IS NOT NULL AND step_name IN ('VIEWED_SIGNUP', 'KYC_COMPLETED', 'CARD_ACTIVATED')
)
SELECT coalesce(r.t, e.t)::DATE, coalesce(r.step_name, e.step_name), count(r.t), count(e.t),
       count(*) FILTER (e.t IS NULL), count(*) FILTER (r.t IS NULL)
FROM r FULL JOIN e ON r.step_name = e.step_name AND r.user_id = e.user_id AND r.t = e.t GROUP BY 1, 2
