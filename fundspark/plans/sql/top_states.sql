-- needs: c_trades
SELECT state, count(*) AS num_transactions, CAST(sum(amount_inr) AS BIGINT) AS total_amount_inr,
  round(avg(amount_inr)) + 0.0 AS avg_amount_inr, min(city_tier) AS city_tier
FROM c_trades GROUP BY state ORDER BY total_amount_inr DESC NULLS LAST, state NULLS LAST LIMIT 10
