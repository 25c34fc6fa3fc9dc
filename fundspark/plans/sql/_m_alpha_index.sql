-- needs: c_returns, c_indices
WITH x AS (
  SELECT date AS nav_date, daily_return_pct AS x FROM c_indices
  WHERE upper(index_name) LIKE '%NIFTY%' AND daily_return_pct IS NOT NULL AND date IS NOT NULL),
p AS (SELECT r.amfi_code, r.ret AS y, x.x FROM c_returns r JOIN x USING (nav_date)),
g AS (
  SELECT amfi_code, count(*) AS n,
    CASE WHEN var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS slope,
    avg(y) AS my, avg(x) AS mx,
    CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(y, x) * covar_pop(y, x) / (var_pop(x) * var_pop(y)) END AS r2
  FROM p GROUP BY amfi_code)
SELECT amfi_code,
  round_even((my - slope * mx) * 25200 * 1e4, 0) / 1e4 + 0.0 AS alpha_ann_pct,
  round_even(slope * 1e4, 0) / 1e4 + 0.0 AS beta,
  round_even(r2 * 1e4, 0) / 1e4 + 0.0 AS r_squared
FROM g WHERE n >= 50
