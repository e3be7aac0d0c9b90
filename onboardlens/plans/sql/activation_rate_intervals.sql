-- Activation rate per country with Wilson score 95% intervals.
WITH g AS (
    SELECT country, count(*) AS n, count_if(coalesce(has_card_activated, false)) AS k
    FROM dim_users WHERE country IS NOT NULL GROUP BY country),
p AS (SELECT country, n, k, k / n AS p, 1.959963984540054 AS z FROM g)
SELECT country, CAST(n AS BIGINT) AS users, CAST(k AS BIGINT) AS activated, p AS activation_rate,
       (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS ci_low,
       (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS ci_high
FROM p
