-- needs: c_nav
SELECT count(*) AS rows, count(DISTINCT amfi_code) AS distinct_codes, min(amfi_code) AS min_code,
  max(amfi_code) AS max_code, min(nav_date) AS first_date, max(nav_date) AS last_date FROM c_nav
