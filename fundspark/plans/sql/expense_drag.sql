-- needs: c_perf
WITH h AS (
  SELECT category, 1 AS horizon_years, return_1yr_pct AS net, expense_ratio_pct AS e FROM c_perf
  UNION ALL SELECT category, 3, return_3yr_pct, expense_ratio_pct FROM c_perf
  UNION ALL SELECT category, 5, return_5yr_pct, expense_ratio_pct FROM c_perf),
g AS (SELECT *, ((1 + net / 100) / (1 - e / 100) - 1) * 100 AS gross FROM h WHERE net IS NOT NULL AND e < 100)
SELECT category, horizon_years, count(*) AS schemes, avg(net) AS net_return_pct, avg(gross) AS gross_return_pct,
  avg(gross - net) AS drag_pct
FROM g GROUP BY category, horizon_years
