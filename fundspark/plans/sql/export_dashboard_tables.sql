-- needs: c_funds, c_nav, c_trades, c_indices, c_aum, c_sip, c_flows, c_folios, c_holdings, c_perf
SELECT 'dim_fund' AS table_name, count(*) AS row_count FROM c_funds
UNION ALL SELECT 'fact_nav', count(*) FROM c_nav WHERE nav_date >= DATE '2022-01-01'
UNION ALL SELECT 'fact_transactions', count(*) FROM c_trades
UNION ALL SELECT 'fact_benchmark_indices', count(*) FROM c_indices
UNION ALL SELECT 'fact_aum', count(*) FROM c_aum
UNION ALL SELECT 'fact_sip_industry', count(*) FROM c_sip
UNION ALL SELECT 'fact_category_inflows', count(*) FROM c_flows
UNION ALL SELECT 'fact_folio_count', count(*) FROM c_folios
UNION ALL SELECT 'fact_portfolio_holdings', count(*) FROM c_holdings
UNION ALL SELECT 'fact_performance', count(*) FROM c_perf
UNION ALL SELECT 'kpi_summary', 1
