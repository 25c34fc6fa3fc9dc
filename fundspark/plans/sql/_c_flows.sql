-- Cleaned category net inflows, exact repeats removed.
SELECT DISTINCT
  CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE) END AS month,
  regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
  CASE WHEN regexp_full_match(regexp_replace(net_inflow_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(net_inflow_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS net_inflow_crore
FROM category_flows
