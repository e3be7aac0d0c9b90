WITH c AS (SELECT user_id, signup_at, date_trunc('month', signup_at)::DATE AS cohort_month FROM app_users WHERE signup_at IS NOT NULL),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
r AS (SELECT cohort_month, step_name, count(DISTINCT c.user_id) AS users FROM c JOIN funnel_events e ON e.user_id = c.user_id
      WHERE e.event_time <= c.signup_at + INTERVAL 168 HOUR GROUP BY ALL)
SELECT n.cohort_month, s.step_order::INT, s.step_name, cohort_users, coalesce(users, 0), coalesce(users, 0) / cohort_users
FROM n CROSS JOIN funnel_steps s LEFT JOIN r ON r.cohort_month = n.cohort_month AND r.step_name = s.step_name
