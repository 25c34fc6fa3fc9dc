-- needs: c_nav, c_funds
WITH top AS (
  SELECT amfi_code, min(label) AS label FROM (
    SELECT amfi_code, substr(split_part(scheme_name, ' - ', 1), 1, 30) AS label
    FROM c_funds ORDER BY expense_ratio_pct DESC NULLS LAST, amfi_code LIMIT 10)
  GROUP BY amfi_code)
SELECT n.amfi_code, t.label, n.nav_date, n.nav FROM c_nav n JOIN top t USING (amfi_code)
