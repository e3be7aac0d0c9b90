-- Transactions of iOS users by hour of day and sign-up month; user measures take each user of a group once.
WITH rows_ AS (SELECT CAST(hour(t.transaction_time) AS INT) AS h, CAST(date_trunc('month', d.signup_at) AS DATE) AS m, d.*,
                      CASE WHEN isnan(t.amount_eur) THEN NULL ELSE t.amount_eur END AS amount
               FROM account_transactions t JOIN dim_users d ON d.user_id = t.user_id WHERE d.device = 'iOS'),
people AS (SELECT DISTINCT h, m, user_id, kyc_status, has_card_activated, total_amount_eur FROM rows_),
per_user AS (SELECT h, m, count(*) AS users, count_if(kyc_status = 'APPROVED') AS approved,
                    avg(CAST(coalesce(has_card_activated, false) AS INT)) AS rate, coalesce(sum(total_amount_eur), 0.0) AS total
             FROM people GROUP BY 1, 2),
per_row AS (SELECT h, m, count(*) AS n, coalesce(sum(amount), 0.0) AS s FROM rows_ GROUP BY 1, 2)
SELECT r.h, r.m, CAST(n AS BIGINT), s, CAST(users AS BIGINT), CAST(approved AS BIGINT), rate, total
FROM per_row r JOIN per_user u ON r.h IS NOT DISTINCT FROM u.h AND r.m IS NOT DISTINCT FROM u.m
