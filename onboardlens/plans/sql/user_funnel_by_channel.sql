-- User-level funnel per marketing channel.
WITH c AS (
    SELECT marketing_channel, count(*) AS s1, count_if(coalesce(has_kyc_approved, false)) AS s2,
           count_if(coalesce(has_card_activated, false)) AS s3, count_if(coalesce(has_topup, false)) AS s4
    FROM dim_users WHERE marketing_channel IS NOT NULL GROUP BY marketing_channel)
SELECT * FROM (
    SELECT marketing_channel, 1 AS stage_order, 'Signed up' AS stage, CAST(s1 AS BIGINT) AS users, 100.0 * s1 / s1 AS pct_of_first FROM c
    UNION ALL SELECT marketing_channel, 2, 'KYC approved', CAST(s2 AS BIGINT), 100.0 * s2 / s1 FROM c
    UNION ALL SELECT marketing_channel, 3, 'Card activated', CAST(s3 AS BIGINT), 100.0 * s3 / s1 FROM c
    UNION ALL SELECT marketing_channel, 4, 'First top-up', CAST(s4 AS BIGINT), 100.0 * s4 / s1 FROM c)
