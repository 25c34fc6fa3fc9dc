-- needs: c_funds
-- One dimension row per code: the row with the smallest scheme name.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY scheme_name, fund_house, sub_category, expense_ratio_pct) AS rn
  FROM c_funds) WHERE rn = 1
