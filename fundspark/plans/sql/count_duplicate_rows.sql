-- Rows repeating an earlier row in every column.
SELECT 'nav_quotes' AS dataset, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nav_quotes)) AS duplicate_rows FROM nav_quotes
UNION ALL
SELECT 'investor_trades' AS dataset, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM investor_trades)) AS duplicate_rows FROM investor_trades
UNION ALL
SELECT 'fund_holdings' AS dataset, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_holdings)) AS duplicate_rows FROM fund_holdings
UNION ALL
SELECT 'house_aum' AS dataset, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM house_aum)) AS duplicate_rows FROM house_aum
UNION ALL
SELECT 'category_flows' AS dataset, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_flows)) AS duplicate_rows FROM category_flows
