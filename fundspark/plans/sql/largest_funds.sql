-- needs: c_perf
SELECT amfi_code, scheme_name, fund_house, category, aum_crore, expense_ratio_pct, morningstar_rating
FROM c_perf ORDER BY aum_crore DESC NULLS LAST, amfi_code LIMIT 5
