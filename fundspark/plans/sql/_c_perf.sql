-- Cleaned supplied performance.
SELECT
  regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
  regexp_replace(scheme_name, '^\s+|\s+$', '', 'g') AS scheme_name,
  regexp_replace(fund_house, '^\s+|\s+$', '', 'g') AS fund_house,
  category,
  plan,
  CASE WHEN regexp_full_match(regexp_replace(return_1yr_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(return_1yr_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS return_1yr_pct,
  CASE WHEN regexp_full_match(regexp_replace(return_3yr_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(return_3yr_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS return_3yr_pct,
  CASE WHEN regexp_full_match(regexp_replace(return_5yr_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(return_5yr_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS return_5yr_pct,
  benchmark_3yr_pct,
  CASE WHEN regexp_full_match(regexp_replace(alpha, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(alpha, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS alpha,
  CASE WHEN regexp_full_match(regexp_replace(beta, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(beta, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS beta,
  CASE WHEN regexp_full_match(regexp_replace(sharpe_ratio, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(sharpe_ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sharpe_ratio,
  CASE WHEN regexp_full_match(regexp_replace(sortino_ratio, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(sortino_ratio, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS sortino_ratio,
  CASE WHEN regexp_full_match(regexp_replace(std_dev_ann_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(std_dev_ann_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS std_dev_ann_pct,
  CASE WHEN regexp_full_match(regexp_replace(max_drawdown_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(max_drawdown_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS max_drawdown_pct,
  aum_crore,
  CASE WHEN regexp_full_match(regexp_replace(expense_ratio_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(expense_ratio_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS expense_ratio_pct,
  morningstar_rating,
  risk_grade
FROM scheme_returns
