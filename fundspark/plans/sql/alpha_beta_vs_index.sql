-- needs: m_alpha_index, c_names
SELECT a.amfi_code, coalesce(n.scheme_name, a.amfi_code) AS scheme_name, alpha_ann_pct, beta, r_squared
FROM m_alpha_index a LEFT JOIN c_names n USING (amfi_code)
