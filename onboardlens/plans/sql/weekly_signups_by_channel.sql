-- Sign-ups per Monday-start week and marketing channel.
SELECT CAST(date_trunc('week', signup_at) AS DATE) AS signup_week, marketing_channel,
       CAST(count(*) AS BIGINT) AS users
FROM app_users WHERE signup_at IS NOT NULL AND marketing_channel IS NOT NULL GROUP BY 1, 2
