-- needs: m_excess
SELECT amfi_code, index_name, count(*) AS days,
  CASE WHEN max(ex) > min(ex) THEN avg(ex) * 252 / (stddev_samp(ex) * sqrt(252.0)) END AS information_ratio
FROM m_excess GROUP BY amfi_code, index_name HAVING count(*) >= 2
