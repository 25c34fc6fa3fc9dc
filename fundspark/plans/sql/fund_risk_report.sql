-- needs: c_returns, m_sharpe, m_sortino, m_drawdown, m_var, c_holdings, c_fund_row
WITH v AS (SELECT amfi_code, stddev_samp(ret) * sqrt(252.0) * 100 AS ann_vol_pct FROM c_returns GROUP BY amfi_code),
h AS (SELECT amfi_code, sum(weight_pct * weight_pct) AS hhi_score FROM c_holdings GROUP BY amfi_code)
SELECT v.amfi_code, f.scheme_name, f.fund_house, v.ann_vol_pct, s.sharpe_ratio, o.sortino_ratio,
  d.max_drawdown_pct, r.var_95_daily, r.cvar_95_daily, h.hhi_score
FROM v JOIN m_sharpe s USING (amfi_code) JOIN m_sortino o USING (amfi_code) JOIN m_drawdown d USING (amfi_code)
JOIN m_var r USING (amfi_code) LEFT JOIN h USING (amfi_code) LEFT JOIN c_fund_row f USING (amfi_code)
