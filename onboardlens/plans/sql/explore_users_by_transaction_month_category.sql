-- Users explore by their transactions' month and category; a user without any is in the group of NULLs.
WITH tx AS (SELECT user_id, CAST(date_trunc('month', transaction_time) AS DATE) AS m, category,
                   CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END AS amount FROM account_transactions),
spent AS (SELECT m, category, count(*) AS n, sum(amount) AS s FROM tx SEMI JOIN dim_users USING (user_id) GROUP BY 1, 2),
member AS (SELECT DISTINCT d.user_id, tx.m, tx.category, coalesce(d.has_card_activated, false) AS active
           FROM dim_users d LEFT JOIN tx ON tx.user_id = d.user_id),
fn AS (SELECT user_id, count(*) AS n FROM funnel_events GROUP BY user_id),
grouped AS (SELECT m, category, count(*) AS users, avg(CAST(active AS INT)) AS rate, coalesce(sum(fn.n), 0) AS steps, count(fn.n) AS in_step
            FROM member LEFT JOIN fn ON fn.user_id = member.user_id GROUP BY 1, 2)
SELECT g.m, g.category, CAST(users AS BIGINT), rate, CAST(coalesce(n, 0) AS BIGINT), coalesce(s, 0.0), CAST(steps AS BIGINT), CAST(in_step AS BIGINT)
FROM grouped g LEFT JOIN spent x ON x.m IS NOT DISTINCT FROM g.m AND x.category IS NOT DISTINCT FROM g.category
