-- Per-user transaction summary, ids without a user included.
SELECT user_id, min(transaction_time) AS first_transaction_at,
       CAST(count(transaction_time) AS BIGINT) AS total_transactions,
       coalesce(sum(CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END), 0.0)
           AS total_amount_eur,
       min(transaction_time) IS NOT NULL AS has_topup
FROM account_transactions GROUP BY user_id
