-- needs: c_trades
SELECT age_group, count(*) AS transactions,
  round_even(count(*) * 100.0 / (SELECT count(*) FROM c_trades WHERE age_group IS NOT NULL) * 10, 0) / 10 + 0.0 AS pct
FROM c_trades WHERE age_group IS NOT NULL GROUP BY age_group
