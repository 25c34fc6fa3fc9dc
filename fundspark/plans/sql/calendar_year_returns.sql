-- needs: c_nav
WITH y AS (SELECT amfi_code, CAST(year(nav_date) AS INT) AS year, min(nav_date) AS first_date, max(nav_date) AS last_date
           FROM c_nav GROUP BY ALL)
SELECT y.amfi_code, y.year, y.first_date, y.last_date, (l.nav / f.nav - 1) * 100 AS return_pct
FROM y JOIN c_nav f ON f.amfi_code = y.amfi_code AND f.nav_date = y.first_date
JOIN c_nav l ON l.amfi_code = y.amfi_code AND l.nav_date = y.last_date
