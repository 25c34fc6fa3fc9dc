-- needs: c_nav, c_funds
SELECT n.amfi_code, f.scheme_name, strftime(n.nav_date, '%Y-%m') AS month,
  CAST(sign(sum(CAST(CAST(n.nav AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) * ((2 * abs(sum(CAST(CAST(n.nav AS DECIMAL(38,10)) * 10000000000 AS HUGEINT))) + count(n.nav) * 1000000) // (2 * count(n.nav) * 1000000)) AS DOUBLE) / 10000 + 0.0 AS avg_nav
FROM c_nav n JOIN c_funds f USING (amfi_code)
WHERE n.nav_date >= DATE '2025-12-01'
GROUP BY n.amfi_code, f.scheme_name, strftime(n.nav_date, '%Y-%m')
