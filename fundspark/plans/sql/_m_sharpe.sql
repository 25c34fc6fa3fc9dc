-- needs: c_returns
SELECT amfi_code,
  round_even(CASE WHEN stddev_samp(ret) > 0
    THEN avg(ret - CAST(0.065 AS DOUBLE) / 252) / stddev_samp(ret) * sqrt(252.0) END * 1e4, 0) / 1e4 + 0.0 AS sharpe_ratio
FROM c_returns GROUP BY amfi_code
