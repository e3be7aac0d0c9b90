-- Users per latest identity-check status per country.
SELECT country, kyc_status, CAST(count(*) AS BIGINT) AS users,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY country) AS pct
FROM dim_users WHERE country IS NOT NULL GROUP BY 1, 2
