-- Row counts of the raw tables; the export is not present among them.
SELECT 'fund_master' AS table_name, true AS exists, count(*) AS row_count FROM fund_master
UNION ALL
SELECT 'nav_quotes' AS table_name, true AS exists, count(*) AS row_count FROM nav_quotes
UNION ALL
SELECT 'index_closes' AS table_name, true AS exists, count(*) AS row_count FROM index_closes
UNION ALL
SELECT 'investor_trades' AS table_name, true AS exists, count(*) AS row_count FROM investor_trades
UNION ALL
SELECT 'scheme_returns' AS table_name, true AS exists, count(*) AS row_count FROM scheme_returns
UNION ALL
SELECT 'house_aum' AS table_name, true AS exists, count(*) AS row_count FROM house_aum
UNION ALL
SELECT 'sip_monthly' AS table_name, true AS exists, count(*) AS row_count FROM sip_monthly
UNION ALL
SELECT 'category_flows' AS table_name, true AS exists, count(*) AS row_count FROM category_flows
UNION ALL
SELECT 'folio_counts' AS table_name, true AS exists, count(*) AS row_count FROM folio_counts
UNION ALL
SELECT 'fund_holdings' AS table_name, true AS exists, count(*) AS row_count FROM fund_holdings
UNION ALL
SELECT 'nav_feed' AS table_name, true AS exists, count(*) AS row_count FROM nav_feed
UNION ALL
SELECT 'fund_scorecard_export', false, CAST(NULL AS BIGINT)
