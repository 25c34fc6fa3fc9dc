-- needs: m_alpha_index, c_names, c_fund_row
SELECT a.amfi_code, coalesce(n.scheme_name, a.amfi_code) AS scheme_name, alpha_ann_pct, beta, r_squared,
  f.sub_category, f.expense_ratio_pct
FROM m_alpha_index a LEFT JOIN c_names n USING (amfi_code) LEFT JOIN c_fund_row f USING (amfi_code)
