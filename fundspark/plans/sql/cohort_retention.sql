-- needs: c_trades
WITH a AS (SELECT DISTINCT investor_id, CAST(date_trunc('month', transaction_date) AS DATE) AS m
           FROM c_trades WHERE transaction_date IS NOT NULL),
c AS (SELECT investor_id, min(m) AS cohort_month FROM a GROUP BY investor_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
x AS (SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
        count(*) AS active FROM a JOIN c USING (investor_id) GROUP BY 1, 2)
SELECT x.cohort_month, x.month_offset, s.cohort_size, x.active, x.active / s.cohort_size AS retention
FROM x JOIN s USING (cohort_month)
