-- needs: c_nav, m_sharpe
WITH top AS (SELECT amfi_code FROM m_sharpe ORDER BY sharpe_ratio DESC NULLS LAST, amfi_code LIMIT 5),
b AS (SELECT nav_date, avg(daily_return_pct) AS r FROM c_nav GROUP BY nav_date)
SELECT 'fund' AS kind, amfi_code AS series, nav_date,
  100.0 * product(1 + coalesce(daily_return_pct, 0.0)) OVER (PARTITION BY amfi_code ORDER BY nav_date
                                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM c_nav WHERE amfi_code IN (SELECT amfi_code FROM top)
UNION ALL
SELECT 'benchmark', 'peer_benchmark', nav_date,
  100.0 * product(1 + coalesce(r, 0.0)) OVER (ORDER BY nav_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
FROM b
