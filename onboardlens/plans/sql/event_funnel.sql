-- Distinct users per known step and share of the first step.
WITH counts AS (
    SELECT s.step_order, s.step_name,
           CAST(nullif(count(DISTINCT e.user_id), 0) AS BIGINT) AS users
    FROM funnel_steps s LEFT JOIN funnel_events e ON e.step_name = s.step_name
    GROUP BY s.step_order, s.step_name)
SELECT step_order, step_name, users,
       100.0 * users / nullif((SELECT users FROM counts ORDER BY step_order LIMIT 1), 0)
           AS pct_of_first
FROM counts
