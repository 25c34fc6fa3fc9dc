-- needs: m_sharpe, c_names
SELECT s.amfi_code, coalesce(n.scheme_name, s.amfi_code) AS scheme_name, s.sharpe_ratio
FROM m_sharpe s LEFT JOIN c_names n USING (amfi_code)
