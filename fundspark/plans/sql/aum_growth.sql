-- needs: c_aum
SELECT fund_house, aum_2022, aum_2025,
  round(CASE WHEN aum_2022 <> 0 THEN (aum_2025 - aum_2022) / aum_2022 * 100 END * 10) / 10 + 0.0 AS growth_pct
FROM (SELECT fund_house,
        max(aum_lakh_crore) FILTER (WHERE year(date) = 2022) AS aum_2022,
        max(aum_lakh_crore) FILTER (WHERE year(date) = 2025) AS aum_2025
      FROM c_aum GROUP BY fund_house)
