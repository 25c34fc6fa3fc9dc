-- Cleaned fund-house assets, exact repeats removed.
SELECT DISTINCT
  CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS date,
  regexp_replace(fund_house, '^\s+|\s+$', '', 'g') AS fund_house,
  CASE WHEN regexp_full_match(regexp_replace(aum_lakh_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(aum_lakh_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS aum_lakh_crore,
  CAST(trunc(CASE WHEN regexp_full_match(regexp_replace(aum_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(aum_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS BIGINT) AS aum_crore,
  num_schemes
FROM house_aum
