-- needs: c_trades
SELECT city_tier, CAST(sum(amount_inr) AS BIGINT) AS amount_inr,
  round_even(sum(amount_inr) * 100.0 / (SELECT sum(amount_inr) FROM c_trades WHERE city_tier IS NOT NULL) * 10, 0) / 10 + 0.0 AS pct
FROM c_trades WHERE city_tier IS NOT NULL GROUP BY city_tier
