-- needs: c_funds
WITH v AS (
  SELECT DISTINCT 'fund_house' AS column_name, fund_house AS value FROM c_funds WHERE fund_house IS NOT NULL
  UNION ALL SELECT DISTINCT 'category', category FROM c_funds WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'sub_category', sub_category FROM c_funds WHERE sub_category IS NOT NULL
  UNION ALL SELECT DISTINCT 'risk_category', risk_category FROM c_funds WHERE risk_category IS NOT NULL)
SELECT column_name, value, count(*) OVER (PARTITION BY column_name) AS n_distinct FROM v
