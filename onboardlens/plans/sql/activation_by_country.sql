-- Card activation rate per country, highest first.
SELECT country, CAST(count(*) AS BIGINT) AS users, CAST(count_if(coalesce(has_card_activated, false)) AS BIGINT) AS activated,
       count_if(coalesce(has_card_activated, false)) / count(*) AS activation_rate
FROM dim_users WHERE country IS NOT NULL GROUP BY country
ORDER BY activation_rate DESC, country
