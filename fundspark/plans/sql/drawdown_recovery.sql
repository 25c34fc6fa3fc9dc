-- needs: c_returns, c_names
WITH h AS (SELECT amfi_code, nav_date, nav, max(nav) OVER (PARTITION BY amfi_code ORDER BY nav_date) AS high FROM c_returns),
worst AS (
  SELECT amfi_code, min(nav / high - 1) AS dd, arg_min(struct_pack(d := nav_date, high := high), (nav / high - 1, nav_date)) AS t,
    max(nav_date) AS last_date
  FROM h GROUP BY amfi_code),
dated AS (
  SELECT w.amfi_code, w.dd, w.last_date, w.t.d AS trough_date,
    (SELECT max(nav_date) FROM h WHERE h.amfi_code = w.amfi_code AND h.nav_date < w.t.d AND h.nav = w.t.high) AS peak_date,
    (SELECT min(nav_date) FROM h WHERE h.amfi_code = w.amfi_code AND h.nav_date > w.t.d AND h.nav >= w.t.high) AS recovery_date
  FROM worst w)
SELECT d.amfi_code, coalesce(n.scheme_name, d.amfi_code) AS scheme_name, dd * 100 AS drawdown_pct,
  CASE WHEN dd < 0 THEN peak_date END AS peak_date, CASE WHEN dd < 0 THEN trough_date END AS trough_date,
  CASE WHEN dd < 0 THEN recovery_date END AS recovery_date,
  CAST(CASE WHEN dd < 0 THEN coalesce(recovery_date, last_date) - peak_date ELSE 0 END AS INTEGER) AS days_waited
FROM dated d LEFT JOIN c_names n USING (amfi_code)
