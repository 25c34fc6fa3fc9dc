-- needs: c_trades
SELECT state, CAST(sum(amount_inr) AS BIGINT) AS sip_amount_inr FROM c_trades
WHERE transaction_type = 'Sip' AND state IS NOT NULL GROUP BY state
ORDER BY sip_amount_inr DESC, state LIMIT 10
