-- needs: c_returns
WITH q AS (SELECT amfi_code, quantile_cont(ret, 0.05) AS v FROM c_returns GROUP BY amfi_code)
SELECT r.amfi_code,
  round_even(q.v * 1e4, 0) / 1e4 + 0.0 AS var_95_daily,
  round_even(avg(r.ret) FILTER (WHERE r.ret <= q.v) * 1e4, 0) / 1e4 + 0.0 AS cvar_95_daily,
  round_even(q.v * sqrt(252.0) * 1e4, 0) / 1e4 + 0.0 AS var_95_annualized
FROM c_returns r JOIN q USING (amfi_code)
GROUP BY r.amfi_code, q.v
