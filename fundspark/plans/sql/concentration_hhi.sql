-- needs: c_holdings, c_names
SELECT h.amfi_code, sum(weight_pct * weight_pct) AS hhi_score, coalesce(n.scheme_name, h.amfi_code) AS scheme_name
FROM c_holdings h LEFT JOIN c_names n USING (amfi_code) GROUP BY h.amfi_code, n.scheme_name
