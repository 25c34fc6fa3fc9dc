-- needs: c_trades_parsed
-- Cleaned trades: positive whole amounts, exact repeats removed.
SELECT DISTINCT investor_id, transaction_date, amfi_code, transaction_type,
  CAST(trunc(amount_inr) AS BIGINT) AS amount_inr, state, city, city_tier, age_group, gender,
  annual_income_lakh, payment_mode, kyc_status
FROM c_trades_parsed WHERE amount_inr > 0
