-- needs: c_trades_parsed
SELECT transaction_type, count(*) AS rows FROM c_trades_parsed
WHERE transaction_type IS NULL OR transaction_type NOT IN ('Sip', 'Lumpsum', 'Redemption')
GROUP BY transaction_type
