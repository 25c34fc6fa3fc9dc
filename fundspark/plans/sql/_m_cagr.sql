-- needs: c_returns
WITH l AS (SELECT *, max(nav_date) OVER (PARTITION BY amfi_code) AS last_d FROM c_returns),
g AS (
  SELECT amfi_code,
    arg_max(nav, nav_date) AS last_nav,
    arg_min(nav, nav_date) FILTER (WHERE nav_date >= last_d - 365) AS s1,
    arg_min(nav, nav_date) FILTER (WHERE nav_date >= last_d - 1095) AS s3,
    arg_min(nav, nav_date) FILTER (WHERE nav_date >= last_d - 1642) AS s5
  FROM l GROUP BY amfi_code)
SELECT amfi_code,
  round_even((pow(last_nav / s1, 1.0 / 1.0) - 1) * 100 * 100, 0) / 100 + 0.0 AS cagr_1yr_pct,
  round_even((pow(last_nav / s3, 1.0 / 3.0) - 1) * 100 * 100, 0) / 100 + 0.0 AS cagr_3yr_pct,
  round_even((pow(last_nav / s5, 1.0 / 4.5) - 1) * 100 * 100, 0) / 100 + 0.0 AS cagr_5yr_pct
FROM g
