-- needs: m_var, c_fund_row
SELECT v.amfi_code, var_95_daily, cvar_95_daily, var_95_annualized, f.scheme_name, f.fund_house
FROM m_var v LEFT JOIN c_fund_row f USING (amfi_code)
