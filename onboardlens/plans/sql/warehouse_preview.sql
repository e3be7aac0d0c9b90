-- The first five fct_funnel rows in stored order.
SELECT CAST(row_number() OVER (ORDER BY user_id, step_order, event_time NULLS LAST, step_name) AS INTEGER) AS rank,
       user_id, CAST(step_order AS INTEGER) AS step_order, step_name, event_time
FROM funnel_events ORDER BY user_id, step_order, event_time NULLS LAST, step_name LIMIT 5
