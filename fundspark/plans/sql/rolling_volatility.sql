-- needs: c_returns
SELECT amfi_code, nav_date,
  CASE WHEN count(ret) OVER w = 63 THEN stddev_samp(ret) OVER w * sqrt(252.0) * 100 END AS vol_63d_pct
FROM c_returns
WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
