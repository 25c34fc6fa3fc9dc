-- needs: c_nav_prices, c_feed_prices
WITH span AS (SELECT amfi_code, min(d) AS lo, max(d) AS hi FROM c_feed_prices GROUP BY amfi_code),
h AS (SELECT p.* FROM c_nav_prices p JOIN span USING (amfi_code) WHERE d BETWEEN lo AND hi)
SELECT amfi_code, d AS price_date,
  CASE WHEN f.nav IS NULL THEN 'history only' WHEN h.nav IS NULL THEN 'feed only' ELSE 'differs' END AS status,
  h.nav AS history_nav, f.nav AS feed_nav, (f.nav / h.nav - 1) * 100 AS gap_pct
FROM h FULL JOIN c_feed_prices f USING (amfi_code, d)
WHERE h.nav IS DISTINCT FROM f.nav
