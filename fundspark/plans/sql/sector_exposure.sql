-- needs: c_holdings
SELECT sector, count(DISTINCT amfi_code) AS num_funds_holding,
  CAST(sign(sum(CAST(CAST(weight_pct AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(weight_pct AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) + count(weight_pct) * 100000000) // (2 * count(weight_pct) * 100000000)) AS DOUBLE) / 100 + 0.0 AS avg_weight_pct,
  CAST(round(sum(CAST(market_value_cr AS DECIMAL(38,10))), 0) AS DOUBLE) + 0.0 AS total_market_value_cr
FROM c_holdings GROUP BY sector
