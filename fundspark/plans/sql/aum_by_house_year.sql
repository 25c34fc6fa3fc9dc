-- needs: c_aum
WITH k AS (SELECT fund_house, year(date) AS year, aum_lakh_crore FROM c_aum WHERE date IS NOT NULL AND fund_house IS NOT NULL),
grid AS (SELECT h.fund_house, y.year FROM (SELECT DISTINCT fund_house FROM k) h CROSS JOIN (SELECT DISTINCT year FROM k) y)
SELECT g.fund_house, CAST(g.year AS INTEGER) AS year, coalesce(avg(k.aum_lakh_crore), 0.0) AS avg_aum_lakh_crore
FROM grid g LEFT JOIN k USING (fund_house, year) GROUP BY g.fund_house, g.year
