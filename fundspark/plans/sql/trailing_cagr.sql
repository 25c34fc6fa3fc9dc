-- needs: m_cagr, c_names
SELECT c.amfi_code, coalesce(n.scheme_name, c.amfi_code) AS scheme_name, cagr_1yr_pct, cagr_3yr_pct, cagr_5yr_pct
FROM m_cagr c LEFT JOIN c_names n USING (amfi_code)
