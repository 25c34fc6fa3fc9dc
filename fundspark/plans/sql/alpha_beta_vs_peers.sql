-- needs: c_nav
WITH b AS (SELECT nav_date, avg(daily_return_pct) AS x FROM c_nav GROUP BY nav_date),
p AS (SELECT n.amfi_code, n.daily_return_pct AS y, b.x FROM c_nav n JOIN b USING (nav_date)
      WHERE n.daily_return_pct IS NOT NULL AND b.x IS NOT NULL),
g AS (
  SELECT amfi_code, count(*) AS n,
    CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS slope,
    avg(y) AS my, avg(x) AS mx,
    CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(y, x) * covar_pop(y, x) / (var_pop(x) * var_pop(y)) END AS r2
  FROM p GROUP BY amfi_code)
SELECT amfi_code,
  round_even((my - slope * mx) * 25200 * 1e4, 0) / 1e4 + 0.0 AS alpha,
  round_even(slope * 1e4, 0) / 1e4 + 0.0 AS beta,
  round_even(r2 * 1e4, 0) / 1e4 + 0.0 AS r_squared
FROM g WHERE n >= 30
