-- needs: c_returns
SELECT amfi_code, round_even(min(dd) * 100 * 100, 0) / 100 + 0.0 AS max_drawdown_pct FROM (
  SELECT amfi_code, nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd
  FROM c_returns)
GROUP BY amfi_code
