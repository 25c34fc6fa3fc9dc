-- needs: m_scorecard
SELECT amfi_code, substr(scheme_name, 1, 32) AS short_name, composite_score,
  CASE WHEN composite_score >= 70 THEN 'high' WHEN composite_score >= 40 THEN 'mid' ELSE 'low' END AS band
FROM m_scorecard ORDER BY composite_score DESC NULLS LAST, amfi_code LIMIT 20
