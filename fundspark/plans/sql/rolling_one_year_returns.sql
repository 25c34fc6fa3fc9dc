-- needs: c_nav
SELECT a.amfi_code, a.nav_date, (a.nav / b.nav - 1) * 100 AS return_1y_pct
FROM (SELECT *, nav_date - 365 AS base_date FROM c_nav) a
ASOF LEFT JOIN c_nav b ON a.amfi_code = b.amfi_code AND a.base_date >= b.nav_date
