-- Surviving price observations: parsed, no null date or NAV, first line per
-- (code, date), NAV above zero.
SELECT amfi_code, d, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY line_no) AS rn FROM (
    SELECT line_no,
      regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS amfi_code,
      CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS d,
      CASE WHEN regexp_full_match(regexp_replace(nav, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
           THEN TRY_CAST(regexp_replace(nav, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS nav
    FROM nav_quotes)
  WHERE d IS NOT NULL AND nav IS NOT NULL)
WHERE rn = 1 AND nav > 0
