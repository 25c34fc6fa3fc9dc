-- needs: c_trades
SELECT age_group, count(*) AS num_sip_transactions, round(avg(amount_inr)) + 0.0 AS avg_sip_amount_inr,
  CAST(sum(amount_inr) AS BIGINT) AS total_invested_inr
FROM c_trades WHERE transaction_type = 'Sip' GROUP BY age_group
