-- Every transaction with a clean amount, its date and hour.
SELECT user_id, transaction_time,
       CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END AS amount_eur,
       category, merchant_country, transaction_type,
       CAST(transaction_time AS DATE) AS transaction_date,
       CAST(hour(transaction_time) AS INTEGER) AS transaction_hour
FROM account_transactions
