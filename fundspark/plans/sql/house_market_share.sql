-- needs: c_aum
WITH c AS (SELECT date, fund_house, max(aum_lakh_crore) AS aum_lakh_crore FROM c_aum
           WHERE date IS NOT NULL AND fund_house IS NOT NULL AND aum_lakh_crore IS NOT NULL GROUP BY 1, 2)
SELECT date, fund_house, aum_lakh_crore, aum_lakh_crore * 100.0 / sum(aum_lakh_crore) OVER (PARTITION BY date) AS share_pct,
  CAST(rank() OVER (PARTITION BY date ORDER BY aum_lakh_crore DESC) AS INTEGER) AS rank
FROM c
