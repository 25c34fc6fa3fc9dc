-- needs: m_sortino, c_names
SELECT s.amfi_code, coalesce(n.scheme_name, s.amfi_code) AS scheme_name, s.sortino_ratio
FROM m_sortino s LEFT JOIN c_names n USING (amfi_code)
