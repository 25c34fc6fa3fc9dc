-- Per-column stored type and null count of the raw trades.
SELECT 'line_no' AS column_name, 'bigint' AS data_type, count(*) - count(line_no) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'investor_id' AS column_name, 'string' AS data_type, count(*) - count(investor_id) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'transaction_date' AS column_name, 'string' AS data_type, count(*) - count(transaction_date) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'amfi_code' AS column_name, 'string' AS data_type, count(*) - count(amfi_code) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'transaction_type' AS column_name, 'string' AS data_type, count(*) - count(transaction_type) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'amount_inr' AS column_name, 'string' AS data_type, count(*) - count(amount_inr) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'state' AS column_name, 'string' AS data_type, count(*) - count(state) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'city' AS column_name, 'string' AS data_type, count(*) - count(city) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'city_tier' AS column_name, 'string' AS data_type, count(*) - count(city_tier) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'age_group' AS column_name, 'string' AS data_type, count(*) - count(age_group) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'gender' AS column_name, 'string' AS data_type, count(*) - count(gender) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'annual_income_lakh' AS column_name, 'double' AS data_type, count(*) - count(annual_income_lakh) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'payment_mode' AS column_name, 'string' AS data_type, count(*) - count(payment_mode) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
UNION ALL
SELECT 'kyc_status' AS column_name, 'string' AS data_type, count(*) - count(kyc_status) AS null_count, count(*) AS row_count, 14 AS column_count FROM investor_trades
