-- needs: c_nav_prices
-- Gap-filled business-day prices with stored returns (6 dp, half to even).
WITH wk AS (SELECT * FROM c_nav_prices WHERE isodow(d) <= 5),
bounds AS (
  SELECT amfi_code, min(d) AS first_d,
         (SELECT max(d) FROM c_nav_prices) AS e
  FROM wk GROUP BY amfi_code),
cal AS (
  SELECT amfi_code, CAST(unnest(generate_series(first_d, e, INTERVAL 1 DAY)) AS DATE) AS nav_date
  FROM bounds),
filled AS (
  SELECT c.amfi_code, c.nav_date, p.nav
  FROM (SELECT * FROM cal WHERE isodow(nav_date) <= 5) c
  ASOF JOIN wk p ON c.amfi_code = p.amfi_code AND c.nav_date >= p.d)
SELECT amfi_code, nav_date, nav,
  round_even(CAST((nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) - 1) AS DOUBLE) * 1e6, 0) / 1e6 + 0.0
    AS daily_return_pct
FROM filled
