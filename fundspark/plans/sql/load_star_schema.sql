-- needs: c_funds, c_nav, c_trades, c_perf, c_aum, c_sip, c_flows, c_folios, c_holdings, c_indices
WITH codes AS (SELECT DISTINCT amfi_code FROM c_funds WHERE amfi_code IS NOT NULL),
s AS (
  SELECT 'dim_fund' AS table_name, count(*) AS row_count,
    count(*) FILTER (WHERE amfi_code IS NULL OR fund_house IS NULL OR scheme_name IS NULL) AS not_null_violations,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT amfi_code FROM c_funds)) AS key_violations, 0 AS orphan_rows FROM c_funds
  UNION ALL SELECT 'fact_nav', count(*), count(*) FILTER (WHERE amfi_code IS NULL OR nav_date IS NULL OR nav IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT amfi_code, nav_date FROM c_nav)),
    count(*) FILTER (WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM c_nav
  UNION ALL SELECT 'fact_transactions', count(*),
    count(*) FILTER (WHERE investor_id IS NULL OR transaction_date IS NULL OR amfi_code IS NULL OR transaction_type IS NULL OR amount_inr IS NULL),
    0, count(*) FILTER (WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM c_trades
  UNION ALL SELECT 'fact_performance', count(*), count(*) FILTER (WHERE amfi_code IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT amfi_code FROM c_perf)),
    count(*) FILTER (WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM c_perf
  UNION ALL SELECT 'fact_aum', count(*), count(*) FILTER (WHERE date IS NULL OR fund_house IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, fund_house FROM c_aum)), 0 FROM c_aum
  UNION ALL SELECT 'fact_sip_industry', count(*), count(*) FILTER (WHERE month IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT month FROM c_sip)), 0 FROM c_sip
  UNION ALL SELECT 'fact_category_inflows', count(*), count(*) FILTER (WHERE month IS NULL OR category IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT month, category FROM c_flows)), 0 FROM c_flows
  UNION ALL SELECT 'fact_folio_count', count(*), count(*) FILTER (WHERE month IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT month FROM c_folios)), 0 FROM c_folios
  UNION ALL SELECT 'fact_portfolio_holdings', count(*), count(*) FILTER (WHERE amfi_code IS NULL OR stock_symbol IS NULL),
    0, count(*) FILTER (WHERE amfi_code IS NULL OR amfi_code NOT IN (SELECT amfi_code FROM codes)) FROM c_holdings
  UNION ALL SELECT 'fact_benchmark_indices', count(*), count(*) FILTER (WHERE date IS NULL OR index_name IS NULL OR close_value IS NULL),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, index_name FROM c_indices)), 0 FROM c_indices)
SELECT table_name, row_count, not_null_violations, CAST(key_violations AS BIGINT) AS key_violations,
  CAST(orphan_rows AS BIGINT) AS orphan_rows, not_null_violations = 0 AND key_violations = 0 AS loaded FROM s
