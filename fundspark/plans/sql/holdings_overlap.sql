-- needs: c_holdings
WITH w AS (SELECT amfi_code, stock_symbol, sum(weight_pct) AS w FROM c_holdings
           WHERE weight_pct IS NOT NULL GROUP BY 1, 2)
SELECT a.amfi_code AS fund_a, b.amfi_code AS fund_b, count(*) AS common_stocks, sum(least(a.w, b.w)) AS overlap_pct
FROM w a JOIN w b ON a.stock_symbol = b.stock_symbol AND a.amfi_code < b.amfi_code
GROUP BY 1, 2
