-- needs: c_holdings, c_names
WITH s AS (SELECT amfi_code, sector, sum(weight_pct) AS w FROM c_holdings GROUP BY amfi_code, sector)
SELECT s.amfi_code, sum(w * w) AS hhi_score, coalesce(n.scheme_name, s.amfi_code) AS scheme_name
FROM s LEFT JOIN c_names n USING (amfi_code) GROUP BY s.amfi_code, n.scheme_name
