-- needs: c_nav
-- Unrounded returns with each fund's first row dropped.
SELECT amfi_code, nav_date, nav, ret FROM (
  SELECT amfi_code, nav_date, nav,
    nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS ret
  FROM c_nav)
WHERE ret IS NOT NULL
