-- needs: c_trades
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, transaction_type, count(*) AS transactions
FROM c_trades WHERE transaction_date IS NOT NULL AND transaction_type IS NOT NULL
GROUP BY 1, 2
