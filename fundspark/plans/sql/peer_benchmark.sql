-- needs: c_nav
SELECT nav_date, avg(daily_return_pct) AS benchmark_return FROM c_nav GROUP BY nav_date
