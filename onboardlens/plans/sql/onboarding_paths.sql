WITH s AS (SELECT step_order, step_name, row_number() OVER (ORDER BY step_order) AS place FROM funnel_steps),
f AS (SELECT user_id, e.step_name, s.step_order, place, min(event_time) AS t FROM funnel_events e JOIN s USING (step_name)
      WHERE event_time IS NOT NULL GROUP BY ALL),
p AS (SELECT user_id, string_agg(step_name, ' > ' ORDER BY t, step_order) AS path, count(*)::INT AS steps,
             list(place ORDER BY t, step_order) = range(1, count(*) + 1) AS in_order,
             date_diff('microsecond', min(t), max(t)) / 3.6e9 AS hours FROM f GROUP BY user_id)
SELECT path, steps, in_order, count(*) AS users, count(*) / sum(count(*)) OVER () AS share, avg(hours) FROM p GROUP BY path, steps, in_order
