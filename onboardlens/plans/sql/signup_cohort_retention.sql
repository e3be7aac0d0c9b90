-- Share of each monthly sign-up cohort transacting in each later month.
WITH cohorts AS (
    SELECT user_id, CAST(date_trunc('month', signup_at) AS DATE) AS cohort_month
    FROM app_users WHERE signup_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY 1),
last_month AS (SELECT CAST(date_trunc('month', max(transaction_time)) AS DATE) AS m
               FROM account_transactions WHERE transaction_time IS NOT NULL),
grid AS (SELECT s.cohort_month, s.cohort_users, g.o AS month_offset
         FROM sizes s, last_month l,
              LATERAL (SELECT range AS o FROM range(0, date_diff('month', s.cohort_month, l.m) + 1)) g),
active AS (
    SELECT c.cohort_month,
           date_diff('month', c.cohort_month, CAST(date_trunc('month', t.transaction_time) AS DATE)) AS month_offset,
           count(DISTINCT t.user_id) AS active_users
    FROM account_transactions t JOIN cohorts c ON t.user_id = c.user_id
    WHERE t.transaction_time IS NOT NULL GROUP BY 1, 2)
SELECT g.cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset,
       CAST(g.cohort_users AS BIGINT) AS cohort_users,
       CAST(coalesce(a.active_users, 0) AS BIGINT) AS active_users,
       coalesce(a.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN active a ON a.cohort_month = g.cohort_month AND a.month_offset = g.month_offset
