-- Box-plot statistics of amounts for the six most frequent categories.
WITH top AS (
    SELECT category, count(*) AS transactions FROM account_transactions
    WHERE category IS NOT NULL GROUP BY category ORDER BY transactions DESC, category LIMIT 6),
v AS (SELECT t.category, a.amount_eur AS x FROM account_transactions a JOIN top t USING (category)
      WHERE a.amount_eur IS NOT NULL AND NOT isnan(a.amount_eur)),
q AS (SELECT category, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY category),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
wk AS (SELECT f.category, min(CASE WHEN v.x >= f.lo THEN v.x END) AS wl,
              max(CASE WHEN v.x <= f.hi THEN v.x END) AS wh FROM f JOIN v USING (category)
       GROUP BY f.category),
s AS (SELECT f.category, f.n, f.q1, f.median, f.q3,
             CASE WHEN wk.wl <= f.q1 THEN wk.wl ELSE f.q1 END AS whisker_low,
             CASE WHEN wk.wh >= f.q3 THEN wk.wh ELSE f.q3 END AS whisker_high
      FROM f JOIN wk USING (category))
SELECT t.category, CAST(t.transactions AS BIGINT) AS transactions, CAST(coalesce(s.n, 0) AS BIGINT) AS n,
       s.q1, s.median, s.q3, s.whisker_low, s.whisker_high,
       CAST((SELECT count(*) FROM v WHERE v.category = t.category
             AND (v.x < s.whisker_low OR v.x > s.whisker_high)) AS BIGINT) AS n_outliers
FROM top t LEFT JOIN s USING (category)
