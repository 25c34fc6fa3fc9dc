-- The newest accepted payload of each exact pair of code and label, line by line; empty text is null.
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY scheme_code, scheme_label ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM nav_feed
  WHERE json_valid(body) AND json_type(body, '$.meta') = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
a AS (SELECT *, CAST(json_extract(body, '$.data') AS JSON[]) AS els FROM ok WHERE rn = 1),
e AS (SELECT *, unnest(els) AS el, unnest(range(1, len(els) + 1)) AS line_no FROM a)
SELECT nullif(scheme_code, '') AS scheme_code, nullif(scheme_label, '') AS scheme_name,
  nullif(json_extract_string(body, '$.meta.fund_house'), '') AS fund_house, line_no,
  nullif(json_extract_string(el, '$.date'), '') AS date, nullif(json_extract_string(el, '$.nav'), '') AS nav
FROM e
