-- needs: c_holdings
WITH t AS (SELECT sector, sum(weight_pct) AS total_weight FROM c_holdings
           WHERE sector IS NOT NULL AND weight_pct IS NOT NULL GROUP BY sector
           ORDER BY total_weight DESC, sector LIMIT 10)
SELECT sector, total_weight, total_weight * 100.0 / sum(total_weight) OVER () AS share_pct FROM t
