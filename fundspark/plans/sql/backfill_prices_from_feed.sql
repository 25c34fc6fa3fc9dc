-- needs: c_nav_prices, c_feed_prices
WITH both_sources AS (
  SELECT amfi_code, d, nav, 'history' AS source FROM c_nav_prices
  UNION ALL
  SELECT f.amfi_code, f.d, f.nav, 'feed' FROM c_feed_prices f ANTI JOIN c_nav_prices USING (amfi_code, d)),
wk AS (SELECT * FROM both_sources WHERE isodow(d) <= 5),
cal AS (
  SELECT amfi_code, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM both_sources), INTERVAL 1 DAY)) AS DATE) AS nav_date
  FROM wk GROUP BY amfi_code),
filled AS (
  SELECT c.amfi_code, c.nav_date, p.nav, CASE WHEN p.d = c.nav_date THEN p.source ELSE 'filled' END AS source
  FROM (SELECT * FROM cal WHERE isodow(nav_date) <= 5) c
  ASOF JOIN wk p ON c.amfi_code = p.amfi_code AND c.nav_date >= p.d)
SELECT amfi_code, nav_date, nav,
  round_even(CAST((nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1) AS DOUBLE) * 1e6, 0) / 1e6 + 0.0
    AS daily_return_pct, source
FROM filled
