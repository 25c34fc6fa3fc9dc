-- needs: c_trades_parsed
WITH p AS (
  SELECT line_no, regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS d,
    CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS nav
  FROM nav_quotes),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY line_no) AS rn
                     FROM p WHERE d IS NOT NULL AND nav IS NOT NULL) WHERE rn = 1)
SELECT 'nav_null_date_or_nav' AS rule, (SELECT count(*) FROM p WHERE d IS NULL OR nav IS NULL) AS rejected
UNION ALL SELECT 'nav_not_positive', (SELECT count(*) FROM f WHERE nav <= 0)
UNION ALL SELECT 'trade_amount_not_positive', (SELECT count(*) FROM c_trades_parsed WHERE amount_inr IS NULL OR amount_inr <= 0)
