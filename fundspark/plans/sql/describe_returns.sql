-- needs: c_returns
SELECT count(ret) AS count,
  round_even(avg(ret) * 1e6, 0) / 1e6 + 0.0 AS mean,
  round_even(stddev_samp(ret) * 1e6, 0) / 1e6 + 0.0 AS std,
  round_even(min(ret) * 1e6, 0) / 1e6 + 0.0 AS min,
  round_even(quantile_cont(ret, 0.25) * 1e6, 0) / 1e6 + 0.0 AS p25,
  round_even(quantile_cont(ret, 0.5) * 1e6, 0) / 1e6 + 0.0 AS p50,
  round_even(quantile_cont(ret, 0.75) * 1e6, 0) / 1e6 + 0.0 AS p75,
  round_even(max(ret) * 1e6, 0) / 1e6 + 0.0 AS max
FROM c_returns
