-- needs: m_drawdown, c_names
SELECT d.amfi_code, coalesce(n.scheme_name, d.amfi_code) AS scheme_name, d.max_drawdown_pct
FROM m_drawdown d LEFT JOIN c_names n USING (amfi_code)
