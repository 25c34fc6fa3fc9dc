-- needs: c_trades
SELECT gender, transaction_type, CAST(sum(amount_inr) AS BIGINT) AS amount_inr FROM c_trades
WHERE gender IS NOT NULL AND transaction_type IS NOT NULL GROUP BY gender, transaction_type
