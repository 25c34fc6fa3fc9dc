-- needs: c_perf
SELECT amfi_code, scheme_name, fund_house, category, return_3yr_pct, benchmark_3yr_pct,
  round((return_3yr_pct - benchmark_3yr_pct) * 100) / 100 + 0.0 AS alpha_over_benchmark
FROM c_perf ORDER BY return_3yr_pct DESC NULLS LAST, amfi_code LIMIT 5
