-- Share of transactions by type.
SELECT transaction_type, CAST(count(*) AS BIGINT) AS transactions,
       100.0 * count(*) / (SELECT count(*) FROM account_transactions WHERE transaction_type IS NOT NULL) AS pct
FROM account_transactions WHERE transaction_type IS NOT NULL GROUP BY transaction_type
