-- needs: c_nav
WITH top AS (
  SELECT amfi_code FROM (SELECT amfi_code, count(*) AS n FROM c_nav GROUP BY amfi_code)
  ORDER BY n DESC, amfi_code LIMIT 10),
r AS (SELECT amfi_code, nav_date, daily_return_pct AS r FROM c_nav
      WHERE daily_return_pct IS NOT NULL AND amfi_code IN (SELECT amfi_code FROM top)),
c AS (
  SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b,
    CASE WHEN count(*) >= 2 AND var_pop(a.r) > 0 AND var_pop(b.r) > 0 THEN corr(a.r, b.r) END AS correlation
  FROM r a JOIN r b USING (nav_date) GROUP BY a.amfi_code, b.amfi_code)
SELECT ta.amfi_code AS fund_a, tb.amfi_code AS fund_b, c.correlation
FROM top ta CROSS JOIN top tb
LEFT JOIN c ON c.fund_a = ta.amfi_code AND c.fund_b = tb.amfi_code
