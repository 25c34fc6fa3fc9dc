-- needs: c_trades
WITH s AS (SELECT age_group, CAST(amount_inr AS DOUBLE) AS a FROM c_trades
           WHERE transaction_type = 'Sip' AND age_group IS NOT NULL),
q AS (SELECT age_group, quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.5) AS median,
             quantile_cont(a, 0.75) AS q3 FROM s GROUP BY age_group),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (SELECT f.age_group, count(*) AS n, f.q1, f.median, f.q3,
        min(s.a) FILTER (WHERE s.a >= f.lo) AS whisker_low, max(s.a) FILTER (WHERE s.a <= f.hi) AS whisker_high
      FROM s JOIN f USING (age_group) GROUP BY f.age_group, f.q1, f.median, f.q3)
SELECT w.age_group, w.n, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
  (SELECT count(*) FROM s WHERE s.age_group = w.age_group AND (s.a < w.whisker_low OR s.a > w.whisker_high)) AS outliers
FROM w
