-- needs: m_sharpe, m_sortino, m_drawdown, c_perf
WITH c AS (SELECT * FROM m_sharpe FULL JOIN m_sortino USING (amfi_code) FULL JOIN m_drawdown USING (amfi_code))
SELECT amfi_code,
  c.sharpe_ratio AS sharpe_computed, p.sharpe_ratio AS sharpe_supplied, c.sharpe_ratio - p.sharpe_ratio AS sharpe_gap,
  c.sortino_ratio AS sortino_computed, p.sortino_ratio AS sortino_supplied, c.sortino_ratio - p.sortino_ratio AS sortino_gap,
  c.max_drawdown_pct AS drawdown_computed, p.max_drawdown_pct AS drawdown_supplied,
  c.max_drawdown_pct - p.max_drawdown_pct AS drawdown_gap
FROM c FULL JOIN (SELECT amfi_code, sharpe_ratio, sortino_ratio, max_drawdown_pct FROM c_perf) p USING (amfi_code)
