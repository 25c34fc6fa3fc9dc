-- Shape, duplicates and null cells of every raw table.
SELECT *, CASE WHEN duplicate_rows > 0 OR null_cells > 0 THEN 'check' ELSE 'clean' END AS status FROM (
SELECT 'fund_master' AS dataset, count(*) AS row_count, 15 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_master)) AS duplicate_rows,
  (count(*) - count(amfi_code)) + (count(*) - count(fund_house)) + (count(*) - count(scheme_name)) + (count(*) - count(category)) + (count(*) - count(sub_category)) + (count(*) - count(plan)) + (count(*) - count(launch_date)) + (count(*) - count(benchmark)) + (count(*) - count(expense_ratio_pct)) + (count(*) - count(exit_load_pct)) + (count(*) - count(min_sip_amount)) + (count(*) - count(min_lumpsum_amount)) + (count(*) - count(fund_manager)) + (count(*) - count(risk_category)) + (count(*) - count(sebi_category_code)) AS null_cells
FROM fund_master
UNION ALL
SELECT 'nav_quotes' AS dataset, count(*) AS row_count, 4 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_quotes)) AS duplicate_rows,
  (count(*) - count(line_no)) + (count(*) - count(amfi_code)) + (count(*) - count(date)) + (count(*) - count(nav)) AS null_cells
FROM nav_quotes
UNION ALL
SELECT 'index_closes' AS dataset, count(*) AS row_count, 4 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM index_closes)) AS duplicate_rows,
  (count(*) - count(line_no)) + (count(*) - count(date)) + (count(*) - count(index_name)) + (count(*) - count(close_value)) AS null_cells
FROM index_closes
UNION ALL
SELECT 'investor_trades' AS dataset, count(*) AS row_count, 14 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM investor_trades)) AS duplicate_rows,
  (count(*) - count(line_no)) + (count(*) - count(investor_id)) + (count(*) - count(transaction_date)) + (count(*) - count(amfi_code)) + (count(*) - count(transaction_type)) + (count(*) - count(amount_inr)) + (count(*) - count(state)) + (count(*) - count(city)) + (count(*) - count(city_tier)) + (count(*) - count(age_group)) + (count(*) - count(gender)) + (count(*) - count(annual_income_lakh)) + (count(*) - count(payment_mode)) + (count(*) - count(kyc_status)) AS null_cells
FROM investor_trades
UNION ALL
SELECT 'scheme_returns' AS dataset, count(*) AS row_count, 19 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM scheme_returns)) AS duplicate_rows,
  (count(*) - count(amfi_code)) + (count(*) - count(scheme_name)) + (count(*) - count(fund_house)) + (count(*) - count(category)) + (count(*) - count(plan)) + (count(*) - count(return_1yr_pct)) + (count(*) - count(return_3yr_pct)) + (count(*) - count(return_5yr_pct)) + (count(*) - count(benchmark_3yr_pct)) + (count(*) - count(alpha)) + (count(*) - count(beta)) + (count(*) - count(sharpe_ratio)) + (count(*) - count(sortino_ratio)) + (count(*) - count(std_dev_ann_pct)) + (count(*) - count(max_drawdown_pct)) + (count(*) - count(aum_crore)) + (count(*) - count(expense_ratio_pct)) + (count(*) - count(morningstar_rating)) + (count(*) - count(risk_grade)) AS null_cells
FROM scheme_returns
UNION ALL
SELECT 'house_aum' AS dataset, count(*) AS row_count, 5 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM house_aum)) AS duplicate_rows,
  (count(*) - count(date)) + (count(*) - count(fund_house)) + (count(*) - count(aum_lakh_crore)) + (count(*) - count(aum_crore)) + (count(*) - count(num_schemes)) AS null_cells
FROM house_aum
UNION ALL
SELECT 'sip_monthly' AS dataset, count(*) AS row_count, 6 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sip_monthly)) AS duplicate_rows,
  (count(*) - count(month)) + (count(*) - count(sip_inflow_crore)) + (count(*) - count(active_sip_accounts_crore)) + (count(*) - count(new_sip_accounts_lakh)) + (count(*) - count(sip_aum_lakh_crore)) + (count(*) - count(yoy_growth_pct)) AS null_cells
FROM sip_monthly
UNION ALL
SELECT 'category_flows' AS dataset, count(*) AS row_count, 3 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_flows)) AS duplicate_rows,
  (count(*) - count(month)) + (count(*) - count(category)) + (count(*) - count(net_inflow_crore)) AS null_cells
FROM category_flows
UNION ALL
SELECT 'folio_counts' AS dataset, count(*) AS row_count, 6 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM folio_counts)) AS duplicate_rows,
  (count(*) - count(month)) + (count(*) - count(total_folios_crore)) + (count(*) - count(equity_folios_crore)) + (count(*) - count(debt_folios_crore)) + (count(*) - count(hybrid_folios_crore)) + (count(*) - count(others_folios_crore)) AS null_cells
FROM folio_counts
UNION ALL
SELECT 'fund_holdings' AS dataset, count(*) AS row_count, 8 AS column_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_holdings)) AS duplicate_rows,
  (count(*) - count(amfi_code)) + (count(*) - count(stock_symbol)) + (count(*) - count(stock_name)) + (count(*) - count(sector)) + (count(*) - count(weight_pct)) + (count(*) - count(market_value_cr)) + (count(*) - count(current_price_inr)) + (count(*) - count(portfolio_date)) AS null_cells
FROM fund_holdings
)
