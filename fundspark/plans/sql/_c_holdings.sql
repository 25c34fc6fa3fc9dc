-- Cleaned stock positions, exact repeats removed.
SELECT DISTINCT
  regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
  upper(regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g')) AS stock_symbol,
  stock_name,
  regexp_replace(sector, '^\s+|\s+$', '', 'g') AS sector,
  CASE WHEN regexp_full_match(regexp_replace(weight_pct, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(weight_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight_pct,
  CASE WHEN regexp_full_match(regexp_replace(market_value_cr, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(market_value_cr, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS market_value_cr,
  current_price_inr,
  CASE WHEN regexp_full_match(portfolio_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(portfolio_date AS DATE) END AS portfolio_date
FROM fund_holdings
