-- needs: c_trades
SELECT transaction_type, count(*) AS num_transactions, CAST(sum(amount_inr) AS BIGINT) AS total_amount_inr,
  round(avg(amount_inr)) + 0.0 AS avg_amount_inr,
  round(count(*) * 100.0 / (SELECT count(*) FROM c_trades) * 100) / 100 + 0.0 AS pct_of_total
FROM c_trades GROUP BY transaction_type
