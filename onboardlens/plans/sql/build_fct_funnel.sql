-- Every funnel event as delivered.
SELECT user_id, CAST(step_order AS INTEGER) AS step_order, step_name, event_time
FROM funnel_events
