-- needs: c_perf
SELECT amfi_code, scheme_name, category, sharpe_ratio, std_dev_ann_pct, return_3yr_pct, aum_crore,
  sharpe_ratio >= 1 AS good
FROM c_perf ORDER BY sharpe_ratio DESC NULLS LAST, amfi_code LIMIT 20
