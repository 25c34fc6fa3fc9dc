-- needs: c_nav, c_indices, c_benchmark
WITH f AS (SELECT amfi_code, date_trunc('month', nav_date) AS m, arg_max(nav, nav_date) AS v FROM c_nav GROUP BY ALL),
i AS (SELECT index_name, date_trunc('month', date) AS m, arg_max(close_value, date) AS v
      FROM c_indices WHERE date IS NOT NULL AND close_value > 0 GROUP BY ALL),
p AS (SELECT f.amfi_code, i.index_name, f.v / f0.v AS y, i.v / i0.v AS x
      FROM f JOIN f f0 ON f0.amfi_code = f.amfi_code AND f0.m = f.m - INTERVAL 1 MONTH
      JOIN c_benchmark b ON b.amfi_code = f.amfi_code
      JOIN i ON i.index_name = b.index_name AND i.m = f.m
      JOIN i i0 ON i0.index_name = i.index_name AND i0.m = i.m - INTERVAL 1 MONTH)
SELECT amfi_code, index_name, count(*) FILTER (x > 1) AS up_months, count(*) FILTER (x < 1) AS down_months,
  100 * (exp(avg(ln(y)) FILTER (x > 1)) - 1) / (exp(avg(ln(x)) FILTER (x > 1)) - 1) AS upside_capture_pct,
  100 * (exp(avg(ln(y)) FILTER (x < 1)) - 1) / (exp(avg(ln(x)) FILTER (x < 1)) - 1) AS downside_capture_pct
FROM p GROUP BY amfi_code, index_name
