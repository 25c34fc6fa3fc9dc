-- Cleaned index closes with stored returns.
WITH parsed AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(date AS DATE) END AS date,
    regexp_replace(index_name, '^\s+|\s+$', '', 'g') AS index_name,
    CASE WHEN regexp_full_match(regexp_replace(close_value, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(regexp_replace(close_value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS close_value
  FROM index_closes),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, index_name ORDER BY line_no) AS rn FROM parsed)
  WHERE rn = 1),
dated AS (
  SELECT date, index_name, close_value,
    close_value / NULLIF(lag(close_value) OVER (PARTITION BY index_name ORDER BY date), 0) - 1 AS r
  FROM firsts WHERE date IS NOT NULL)
SELECT date, index_name, close_value, round_even(CAST(r AS DOUBLE) * 1e6, 0) / 1e6 + 0.0 AS daily_return_pct FROM dated
UNION ALL
SELECT date, index_name, close_value, CAST(NULL AS DOUBLE) FROM firsts WHERE date IS NULL
