-- Funnel events of users signed up since July 2024, by week and channel; user measures take each user of a group once.
WITH rows_ AS (SELECT CAST(date_trunc('week', f.event_time) AS DATE) AS w, f.step_name, d.*
               FROM funnel_events f JOIN dim_users d ON d.user_id = f.user_id WHERE d.signup_at >= TIMESTAMP '2024-07-01 00:00:00'),
people AS (SELECT w, marketing_channel AS c, user_id, count(*) AS n, bool_or(step_name = 'FIRST_TOPUP') AS topped,
                  any_value(has_card_activated) AS active, any_value(has_topup) AS topup, any_value(total_amount_eur) AS total
           FROM rows_ GROUP BY 1, 2, 3)
SELECT w, c, CAST(sum(n) AS BIGINT), CAST(count(*) AS BIGINT), CAST(count_if(topped) AS BIGINT),
       CAST(count_if(coalesce(active, false)) AS BIGINT), CAST(count_if(coalesce(topup, false)) AS BIGINT), coalesce(sum(total), 0.0)
FROM people GROUP BY 1, 2
