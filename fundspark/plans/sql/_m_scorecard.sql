-- needs: m_cagr, m_sharpe, m_alpha_index, m_drawdown, c_fund_row, c_names
WITH b AS (
  SELECT c.amfi_code, c.cagr_3yr_pct, s.sharpe_ratio, a.alpha_ann_pct, d.max_drawdown_pct, f.expense_ratio_pct
  FROM m_cagr c JOIN m_sharpe s USING (amfi_code) JOIN m_alpha_index a USING (amfi_code)
  JOIN m_drawdown d USING (amfi_code) JOIN c_fund_row f USING (amfi_code)
  WHERE c.cagr_3yr_pct IS NOT NULL AND s.sharpe_ratio IS NOT NULL AND a.alpha_ann_pct IS NOT NULL
    AND d.max_drawdown_pct IS NOT NULL AND f.expense_ratio_pct IS NOT NULL),
r AS (
  SELECT *,
    rank() OVER (ORDER BY cagr_3yr_pct) + (count(*) OVER (PARTITION BY cagr_3yr_pct) - 1) / 2.0 AS rank_3yr,
    rank() OVER (ORDER BY sharpe_ratio) + (count(*) OVER (PARTITION BY sharpe_ratio) - 1) / 2.0 AS rank_sharpe,
    rank() OVER (ORDER BY alpha_ann_pct) + (count(*) OVER (PARTITION BY alpha_ann_pct) - 1) / 2.0 AS rank_alpha,
    rank() OVER (ORDER BY expense_ratio_pct DESC) + (count(*) OVER (PARTITION BY expense_ratio_pct) - 1) / 2.0 AS rank_expense,
    rank() OVER (ORDER BY max_drawdown_pct DESC) + (count(*) OVER (PARTITION BY max_drawdown_pct) - 1) / 2.0 AS rank_dd
  FROM b),
w AS (SELECT *, 30 * rank_3yr + 25 * rank_sharpe + 20 * rank_alpha + 15 * rank_expense + 10 * rank_dd AS w FROM r)
SELECT w.amfi_code, coalesce(n.scheme_name, w.amfi_code) AS scheme_name,
  cagr_3yr_pct, sharpe_ratio, alpha_ann_pct, max_drawdown_pct, expense_ratio_pct,
  CAST(rank_3yr AS DOUBLE) AS rank_3yr, CAST(rank_sharpe AS DOUBLE) AS rank_sharpe,
  CAST(rank_alpha AS DOUBLE) AS rank_alpha, CAST(rank_expense AS DOUBLE) AS rank_expense,
  CAST(rank_dd AS DOUBLE) AS rank_dd,
  round_even(CAST(CASE WHEN max(w) OVER () > min(w) OVER ()
    THEN (w - min(w) OVER ()) / (max(w) OVER () - min(w) OVER ()) * 100.0 END AS DOUBLE) * 10, 0) / 10 + 0.0 AS composite_score
FROM w LEFT JOIN c_names n USING (amfi_code)
