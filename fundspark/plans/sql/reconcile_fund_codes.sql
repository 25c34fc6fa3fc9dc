WITH m AS (SELECT DISTINCT regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS c FROM fund_master WHERE amfi_code IS NOT NULL),
n AS (SELECT DISTINCT regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS c FROM nav_quotes WHERE amfi_code IS NOT NULL)
SELECT c AS amfi_code, 'missing' AS side, (SELECT count(*) FROM m) AS master_codes, (SELECT count(*) FROM n) AS nav_codes
FROM m WHERE c NOT IN (SELECT c FROM n)
UNION ALL
SELECT c, 'extra', (SELECT count(*) FROM m), (SELECT count(*) FROM n) FROM n WHERE c NOT IN (SELECT c FROM m)
