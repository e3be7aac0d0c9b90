-- Card activation rate per marketing_channel, highest first.
SELECT marketing_channel, CAST(count(*) AS BIGINT) AS users, CAST(count_if(coalesce(has_card_activated, false)) AS BIGINT) AS activated,
       count_if(coalesce(has_card_activated, false)) / count(*) AS activation_rate
FROM dim_users WHERE marketing_channel IS NOT NULL GROUP BY marketing_channel
ORDER BY activation_rate DESC, marketing_channel
