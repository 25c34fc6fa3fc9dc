-- needs: c_returns, c_indices, c_benchmark
WITH p AS (
  SELECT r.amfi_code, r.nav_date, b.index_name, r.ret AS y, i.daily_return_pct AS x
  FROM c_returns r JOIN c_benchmark b USING (amfi_code)
  LEFT JOIN c_indices i ON i.index_name = b.index_name AND i.date = r.nav_date
  WHERE b.index_name IN (SELECT index_name FROM c_indices))
SELECT amfi_code, nav_date, index_name, count(x) OVER w AS pairs,
  CASE WHEN count(*) OVER w = 252 AND max(x) OVER w > min(x) OVER w THEN regr_slope(y, x) OVER w END AS beta
FROM p WINDOW w AS (PARTITION BY amfi_code ORDER BY nav_date ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
