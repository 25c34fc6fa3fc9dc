-- needs: c_funds
-- The index each fund is measured against.
SELECT amfi_code, regexp_replace(benchmark, ' TRI$', '') AS index_name FROM (
  SELECT *, row_number() OVER (PARTITION BY amfi_code ORDER BY scheme_name, benchmark) AS rn FROM c_funds)
WHERE rn = 1 AND benchmark IS NOT NULL
