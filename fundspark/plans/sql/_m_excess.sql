-- needs: c_returns, c_indices, c_benchmark
SELECT r.amfi_code, b.index_name, r.ret - i.daily_return_pct AS ex
FROM c_returns r JOIN c_benchmark b USING (amfi_code)
JOIN c_indices i ON i.index_name = b.index_name AND i.date = r.nav_date
WHERE i.daily_return_pct IS NOT NULL
