-- needs: c_returns, c_names
WITH d AS (
  SELECT amfi_code, year(nav_date) AS year,
    nav / max(nav) OVER (PARTITION BY amfi_code, year(nav_date) ORDER BY nav_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM c_returns)
SELECT d.amfi_code, substr(coalesce(n.scheme_name, d.amfi_code), 1, 20) || '_' || d.amfi_code AS scheme,
  CAST(d.year AS INTEGER) AS year, round_even(min(dd) * 100 * 100, 0) / 100 + 0.0 AS max_dd
FROM d LEFT JOIN c_names n USING (amfi_code)
GROUP BY d.amfi_code, n.scheme_name, d.year
