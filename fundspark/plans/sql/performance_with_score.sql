-- needs: c_perf, m_scorecard
SELECT p.amfi_code, p.scheme_name, p.fund_house, p.category, p.return_3yr_pct, p.sharpe_ratio,
  p.expense_ratio_pct, p.aum_crore, s.composite_score, s.cagr_3yr_pct
FROM c_perf p LEFT JOIN m_scorecard s USING (amfi_code)
