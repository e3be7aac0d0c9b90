-- Card activation rate per device, highest first.
SELECT device, CAST(count(*) AS BIGINT) AS users, CAST(count_if(coalesce(has_card_activated, false)) AS BIGINT) AS activated,
       count_if(coalesce(has_card_activated, false)) / count(*) AS activation_rate
FROM dim_users WHERE device IS NOT NULL GROUP BY device
ORDER BY activation_rate DESC, device
