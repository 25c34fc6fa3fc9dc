-- needs: m_cagr, c_names
SELECT * FROM (
  SELECT c.amfi_code, coalesce(n.scheme_name, c.amfi_code) AS scheme_name, cagr_1yr_pct, cagr_3yr_pct, cagr_5yr_pct
  FROM m_cagr c LEFT JOIN c_names n USING (amfi_code)
  ORDER BY cagr_3yr_pct DESC NULLS LAST, amfi_code LIMIT 15)
WHERE cagr_1yr_pct IS NOT NULL AND cagr_3yr_pct IS NOT NULL
