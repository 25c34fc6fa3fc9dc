-- Cleaned industry monthly totals, missing growth as 0, exact repeats removed.
SELECT DISTINCT
  CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE) END AS month,
  CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(sip_inflow_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(sip_inflow_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS sip_inflow_crore,
  active_sip_accounts_crore,
  new_sip_accounts_lakh,
  sip_aum_lakh_crore,
  coalesce(yoy_growth_pct, 0.0) AS yoy_growth_pct
FROM sip_monthly
