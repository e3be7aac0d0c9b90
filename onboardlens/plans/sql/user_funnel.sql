-- User-level funnel from dim_users.
WITH c AS (
    SELECT count(*) AS s1, count_if(coalesce(has_kyc_approved, false)) AS s2, count_if(coalesce(has_card_activated, false)) AS s3,
           count_if(coalesce(has_topup, false)) AS s4 FROM dim_users)
SELECT * FROM (
    SELECT 1 AS stage_order, 'Signed up' AS stage, CAST(s1 AS BIGINT) AS users, 100.0 * s1 / nullif(s1, 0) AS pct_of_first FROM c
    UNION ALL SELECT 2, 'KYC approved', CAST(s2 AS BIGINT), 100.0 * s2 / nullif(s1, 0) FROM c
    UNION ALL SELECT 3, 'Card activated', CAST(s3 AS BIGINT), 100.0 * s3 / nullif(s1, 0) FROM c
    UNION ALL SELECT 4, 'First top-up', CAST(s4 AS BIGINT), 100.0 * s4 / nullif(s1, 0) FROM c)
