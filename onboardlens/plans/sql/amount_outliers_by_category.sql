-- Transactions beyond the whiskers of a top-six category.
WITH top AS (
    SELECT category, count(*) AS transactions FROM account_transactions
    WHERE category IS NOT NULL GROUP BY category ORDER BY transactions DESC, category LIMIT 6),
v AS (SELECT t.category, a.user_id, a.transaction_time, a.amount_eur AS x
      FROM account_transactions a JOIN top t USING (category)
      WHERE a.amount_eur IS NOT NULL AND NOT isnan(a.amount_eur)),
q AS (SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY category),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
wk AS (SELECT f.category,
              CASE WHEN min(CASE WHEN v.x >= f.lo THEN v.x END) <= any_value(f.q1)
                   THEN min(CASE WHEN v.x >= f.lo THEN v.x END) ELSE any_value(f.q1) END AS wl,
              CASE WHEN max(CASE WHEN v.x <= f.hi THEN v.x END) >= any_value(f.q3)
                   THEN max(CASE WHEN v.x <= f.hi THEN v.x END) ELSE any_value(f.q3) END AS wh
       FROM f JOIN v USING (category) GROUP BY f.category)
SELECT v.category, v.user_id, v.transaction_time, v.x AS amount_eur
FROM v JOIN wk USING (category) WHERE v.x < wk.wl OR v.x > wk.wh
