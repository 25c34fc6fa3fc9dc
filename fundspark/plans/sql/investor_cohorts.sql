-- needs: c_trades
WITH k AS (SELECT * FROM c_trades WHERE transaction_date IS NOT NULL),
c AS (SELECT investor_id, year(min(transaction_date)) AS cohort_year FROM k GROUP BY investor_id),
j AS (SELECT k.*, c.cohort_year FROM k JOIN c USING (investor_id)),
f AS (SELECT cohort_year, amfi_code, count(*) AS n FROM j GROUP BY cohort_year, amfi_code),
top AS (SELECT cohort_year, amfi_code AS top_fund FROM (
          SELECT *, row_number() OVER (PARTITION BY cohort_year ORDER BY n DESC, amfi_code) AS rn FROM f) WHERE rn = 1)
SELECT CAST(j.cohort_year AS INTEGER) AS cohort_year, count(DISTINCT investor_id) AS total_investors,
  avg(amount_inr) AS avg_sip_amount, CAST(sum(amount_inr) AS BIGINT) AS total_invested, t.top_fund
FROM j JOIN top t USING (cohort_year) GROUP BY j.cohort_year, t.top_fund
