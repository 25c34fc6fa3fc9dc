-- The cleaned scheme dimension.
SELECT
  regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
  regexp_replace(fund_house, '^\s+|\s+$', '', 'g') AS fund_house,
  regexp_replace(scheme_name, '^\s+|\s+$', '', 'g') AS scheme_name,
  regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
  regexp_replace(sub_category, '^\s+|\s+$', '', 'g') AS sub_category,
  regexp_replace(plan, '^\s+|\s+$', '', 'g') AS plan,
  CASE WHEN regexp_full_match(launch_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(launch_date AS DATE) END AS launch_date,
  benchmark,
  CASE WHEN regexp_full_match(regexp_replace(expense_ratio_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(regexp_replace(expense_ratio_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS expense_ratio_pct,
  exit_load_pct, min_sip_amount, min_lumpsum_amount, fund_manager,
  regexp_replace(risk_category, '^\s+|\s+$', '', 'g') AS risk_category,
  sebi_category_code
FROM fund_master
