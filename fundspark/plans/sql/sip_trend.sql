-- needs: c_sip
WITH k AS (SELECT * FROM c_sip WHERE month IS NOT NULL),
p AS (SELECT min(month) AS m FROM k WHERE sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM k))
SELECT month, sip_inflow_crore, active_sip_accounts_crore,
  coalesce(month = (SELECT m FROM p) AND sip_inflow_crore = (SELECT max(sip_inflow_crore) FROM k), false) AS is_peak
FROM k
