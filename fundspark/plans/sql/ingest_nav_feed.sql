-- Accepted payloads are valid JSON with a meta object and a data array.
WITH ok AS (
  SELECT * FROM nav_feed
  WHERE json_valid(body) AND json_type(body, '$.meta') = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'),
e AS (SELECT scheme_code, scheme_label, coalesce(json_extract_string(body, '$.meta.fund_house'), '') AS fund_house,
        unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS el FROM ok)
SELECT scheme_code, scheme_label AS scheme_name, fund_house,
  json_extract_string(el, '$.date') AS date, json_extract_string(el, '$.nav') AS nav FROM e
