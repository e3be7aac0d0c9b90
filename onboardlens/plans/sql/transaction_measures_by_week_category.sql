-- Transaction measures by week and category.
WITH t AS (SELECT *, CASE WHEN isnan(amount_eur) THEN NULL ELSE amount_eur END AS amt FROM account_transactions)
SELECT CAST(date_trunc('week', transaction_time) AS DATE) AS transaction_week, category,
       CAST(count(*) AS BIGINT) AS fct_transactions_transactions_count,
       coalesce(sum(amt), 0.0) AS fct_transactions_total_amount_eur,
       avg(amt) AS fct_transactions_avg_transaction_amount_eur,
       CAST(count_if(coalesce(transaction_type = 'CARD_PAYMENT', false)) AS BIGINT) AS fct_transactions_card_payments_count,
       CAST(count_if(coalesce(transaction_type = 'ATM_WITHDRAWAL', false)) AS BIGINT) AS fct_transactions_atm_withdrawals_count,
       CAST(count_if(coalesce(transaction_type = 'TRANSFER', false)) AS BIGINT) AS fct_transactions_transfers_count
FROM t GROUP BY 1, 2
