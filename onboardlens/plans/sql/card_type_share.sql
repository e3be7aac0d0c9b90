-- Share of latest card types among users with an activated card.
SELECT card_type, CAST(count(*) AS BIGINT) AS users,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM dim_users WHERE has_card_activated GROUP BY 1
