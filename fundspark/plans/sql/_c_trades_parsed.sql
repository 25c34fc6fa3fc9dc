-- Trade lines with every cleaning transform, before any row is dropped.
WITH s AS (
  SELECT *,
    regexp_replace(transaction_type, '^\s+|\s+$', '', 'g') AS tt,
    regexp_replace(kyc_status, '^\s+|\s+$', '', 'g') AS kk,
    regexp_replace(amount_inr, '^\s+|\s+$', '', 'g') AS aa
  FROM investor_trades)
SELECT line_no, investor_id,
  CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(transaction_date AS DATE) END AS transaction_date,
  regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
  array_to_string(list_transform(range(1, length(tt) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(tt, i - 1, 1), '\p{L}') THEN upper(substr(tt, i, 1))
         ELSE lower(substr(tt, i, 1)) END), '') AS transaction_type,
  CASE WHEN regexp_full_match(aa, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(aa AS DOUBLE) END AS amount_inr,
  state, city,
  upper(regexp_replace(city_tier, '^\s+|\s+$', '', 'g')) AS city_tier,
  age_group, gender, annual_income_lakh, payment_mode,
  array_to_string(list_transform(range(1, length(kk) + 1), lambda i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(kk, i - 1, 1), '\p{L}') THEN upper(substr(kk, i, 1))
         ELSE lower(substr(kk, i, 1)) END), '') AS kyc_status
FROM s
