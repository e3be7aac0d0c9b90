-- Share of each monthly sign-up cohort reaching each known step.
WITH cohorts AS (SELECT user_id, CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month
                 FROM app_users WHERE signup_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1),
reached AS (SELECT c.cohort_month, e.step_name, count(DISTINCT e.user_id) AS users
            FROM funnel_events e JOIN cohorts c ON e.user_id = c.user_id GROUP BY 1, 2)
SELECT s.cohort_month, CAST(f.step_order AS INTEGER) AS step_order, f.step_name,
       CAST(s.cohort_users AS BIGINT) AS cohort_users, CAST(coalesce(r.users, 0) AS BIGINT) AS users,
       coalesce(r.users, 0) / s.cohort_users AS conversion
FROM sizes s CROSS JOIN funnel_steps f
LEFT JOIN reached r ON r.cohort_month = s.cohort_month AND r.step_name = f.step_name
