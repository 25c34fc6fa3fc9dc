-- needs: m_sharpe, m_sortino, c_names, c_fund_row
SELECT s.amfi_code, coalesce(n.scheme_name, s.amfi_code) AS scheme_name, s.sharpe_ratio, o.sortino_ratio, f.sub_category
FROM m_sharpe s JOIN m_sortino o USING (amfi_code)
LEFT JOIN c_names n USING (amfi_code) LEFT JOIN c_fund_row f USING (amfi_code)
