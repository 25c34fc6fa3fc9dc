-- Feed prices above zero: per stripped code and date the latest fetch, then the larger fetch id, then the larger price.
SELECT amfi_code, d, nav FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code, d ORDER BY fetched_at DESC, fetch_id DESC, nav DESC) AS rn FROM (
    SELECT fetched_at, fetch_id, regexp_replace(scheme_code, '^\s+|\s+$', '', 'g') AS amfi_code,
      CASE WHEN regexp_full_match(json_extract_string(el, '$.date'), '\d{2}-\d{2}-\d{4}')
           THEN CAST(try_strptime(json_extract_string(el, '$.date'), '%d-%m-%Y') AS DATE) END AS d,
      CASE WHEN regexp_full_match(regexp_replace(json_extract_string(el, '$.nav'), '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
           THEN TRY_CAST(regexp_replace(json_extract_string(el, '$.nav'), '^\s+|\s+$', '', 'g') AS DOUBLE) END AS nav
    FROM (
      SELECT fetched_at, fetch_id, scheme_code, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS el
      FROM nav_feed
      WHERE json_valid(body) AND json_type(body, '$.meta') = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'))
  WHERE d IS NOT NULL AND nav > 0)
WHERE rn = 1
