-- needs: c_nav, c_perf, c_indices
WITH top AS (SELECT amfi_code FROM c_perf ORDER BY return_3yr_pct DESC NULLS LAST, amfi_code LIMIT 5)
SELECT 'fund' AS kind, amfi_code AS series, nav_date AS date,
  nav / first_value(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) * 100.0 AS value
FROM c_nav WHERE amfi_code IN (SELECT amfi_code FROM top)
UNION ALL
SELECT 'index', index_name, date,
  close_value / first_value(close_value) OVER (PARTITION BY index_name ORDER BY date) * 100.0
FROM c_indices WHERE upper(index_name) LIKE '%NIFTY%' AND date IS NOT NULL AND close_value IS NOT NULL
