-- needs: i_positions, c_nav
WITH r AS (SELECT amfi_code, nav_date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1 AS ret FROM c_nav),
p AS (SELECT investor_id, amfi_code, value FROM i_positions WHERE units > 1e-6),
h AS (SELECT investor_id, sum(value) AS value, count(*) AS funds FROM p GROUP BY investor_id),
d AS (SELECT p.investor_id, r.nav_date, sum(p.value * r.ret) / any_value(h.value) AS ret
      FROM p JOIN h USING (investor_id) JOIN r USING (amfi_code) WHERE r.ret IS NOT NULL
      GROUP BY p.investor_id, r.nav_date HAVING count(*) = any_value(h.funds)),
s AS (SELECT investor_id, count(*) AS days, quantile_cont(ret, 0.05) AS v, list(ret ORDER BY ret) AS moves FROM d GROUP BY investor_id)
SELECT investor_id, value, coalesce(days, 0) AS days, v AS var_95_daily,
  list_avg(moves[1:1 + (days - 1) // 20]) AS cvar_95_daily
FROM h LEFT JOIN s USING (investor_id)
