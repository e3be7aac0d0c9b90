-- Users who never had an event of the last step, with their furthest step.
WITH reached AS (SELECT e.user_id, s.step_order, s.step_name, min(e.event_time) AS at
                 FROM funnel_events e JOIN funnel_steps s ON s.step_name = e.step_name GROUP BY 1, 2, 3),
far AS (SELECT * FROM reached QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY step_order DESC) = 1)
SELECT u.user_id, f.step_order, f.step_name, f.at,
       date_diff('microsecond', f.at, (SELECT max(event_time) FROM funnel_events)) / 3600000000.0
FROM app_users u LEFT JOIN far f ON f.user_id = u.user_id
WHERE f.step_order IS NULL OR f.step_order < (SELECT max(step_order) FROM funnel_steps)
