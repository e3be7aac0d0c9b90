-- 30-bin histogram of hours to first identity-check completion, approved users.
WITH v AS (SELECT time_to_kyc_hours AS x FROM dim_users
           WHERE has_kyc_approved AND time_to_kyc_hours IS NOT NULL),
b AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / 30.0 AS width FROM b WHERE lo IS NOT NULL),
bins AS (SELECT range AS bin FROM range(30)),
edges AS (SELECT bin, bin * width + lo AS lower,
                 CASE WHEN bin = 29 THEN hi ELSE (bin + 1) * width + lo END AS upper FROM bins, w)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       CAST((SELECT count(*) FROM v WHERE v.x >= e.lower AND (v.x < e.upper OR (e.bin = 29 AND v.x <= e.upper))) AS BIGINT) AS users
FROM edges e
