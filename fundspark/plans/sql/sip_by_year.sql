-- needs: c_sip
SELECT strftime(month, '%Y') AS year, CAST(sum(sip_inflow_crore) AS BIGINT) AS total_sip_inflow_crore,
  CAST(sign(sum(CAST(CAST(yoy_growth_pct AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(yoy_growth_pct AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) + count(yoy_growth_pct) * 100000000) // (2 * count(yoy_growth_pct) * 100000000)) AS DOUBLE) / 100 + 0.0 AS avg_yoy_growth_pct
FROM c_sip GROUP BY strftime(month, '%Y')
