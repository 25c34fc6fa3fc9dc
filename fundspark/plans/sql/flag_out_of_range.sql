-- needs: c_funds, c_perf
SELECT 'master_expense' AS rule, amfi_code, expense_ratio_pct AS value FROM c_funds
WHERE expense_ratio_pct < 0 OR expense_ratio_pct > 3
UNION ALL
SELECT 'perf_expense', amfi_code, expense_ratio_pct FROM c_perf WHERE expense_ratio_pct < 0.1 OR expense_ratio_pct > 2.5
UNION ALL
SELECT 'negative_sharpe', amfi_code, sharpe_ratio FROM c_perf WHERE sharpe_ratio < 0
