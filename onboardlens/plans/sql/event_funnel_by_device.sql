-- Event funnel per user device.
WITH ev AS (SELECT u.device, e.user_id, e.step_name FROM funnel_events e
            JOIN app_users u ON e.user_id = u.user_id WHERE u.device IS NOT NULL),
devices AS (SELECT DISTINCT device FROM ev),
counts AS (
    SELECT d.device, s.step_order, s.step_name,
           CAST(nullif(count(DISTINCT ev.user_id), 0) AS BIGINT) AS users
    FROM devices d CROSS JOIN funnel_steps s
    LEFT JOIN ev ON ev.device = d.device AND ev.step_name = s.step_name
    GROUP BY 1, 2, 3),
firsts AS (SELECT device, arg_min(users, step_order) AS u1 FROM counts GROUP BY device)
SELECT c.device, c.step_order, c.step_name, c.users, 100.0 * c.users / nullif(f.u1, 0) AS pct_of_first
FROM counts c JOIN firsts f USING (device)
