-- needs: c_funds
SELECT amfi_code, scheme_name, fund_house, sub_category, plan, expense_ratio_pct, risk_category
FROM c_funds WHERE expense_ratio_pct < 1.0
