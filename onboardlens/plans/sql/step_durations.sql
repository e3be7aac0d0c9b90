-- Mean hours between consecutive steps over users with both.
WITH firsts AS (
    SELECT e.user_id, s.step_order, min(e.event_time) AS t
    FROM funnel_events e JOIN funnel_steps s ON e.step_name = s.step_name
    WHERE e.event_time IS NOT NULL GROUP BY e.user_id, s.step_order),
pairs AS (
    SELECT a.step_order AS o1, a.step_name AS n1, b.step_name AS n2,
           row_number() OVER (ORDER BY a.step_order) AS transition_order, b.step_order AS o2
    FROM funnel_steps a JOIN funnel_steps b
      ON b.step_order = (SELECT min(step_order) FROM funnel_steps WHERE step_order > a.step_order))
SELECT CAST(p.transition_order AS INTEGER) AS transition_order, p.n1 AS from_step,
       p.n2 AS to_step, CAST(count(f2.t) AS BIGINT) AS users,
       avg(date_diff('microsecond', f1.t, f2.t) / 3.6e9) AS avg_hours
FROM pairs p
LEFT JOIN firsts f1 ON f1.step_order = p.o1
LEFT JOIN firsts f2 ON f2.step_order = p.o2 AND f2.user_id = f1.user_id
GROUP BY p.transition_order, p.n1, p.n2
