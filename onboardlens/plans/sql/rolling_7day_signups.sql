-- Daily sign-up entries with a trailing seven-day mean inside the date range.
WITH bounds AS (SELECT min(CAST(event_time AS DATE)) AS d0, max(CAST(event_time AS DATE)) AS d1
                FROM funnel_events WHERE event_time IS NOT NULL),
days AS (SELECT CAST(g.generate_series AS DATE) AS event_date, b.d0
         FROM bounds b, generate_series(b.d0, b.d1, INTERVAL 1 DAY) g),
daily AS (SELECT CAST(event_time AS DATE) AS event_date, count(DISTINCT user_id) AS n
          FROM funnel_events WHERE event_time IS NOT NULL AND step_name = 'VIEWED_SIGNUP' GROUP BY 1),
filled AS (SELECT d.event_date, d.d0, coalesce(x.n, 0) AS n FROM days d LEFT JOIN daily x USING (event_date))
SELECT event_date, CAST(n AS BIGINT) AS viewed_signup,
       avg(n) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
