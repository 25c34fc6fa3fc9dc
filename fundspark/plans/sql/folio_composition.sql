-- needs: c_folios
SELECT month, 'Equity' AS segment, equity_folios_crore AS folios, 0.0 AS stack_base, equity_folios_crore AS stack_top
FROM c_folios WHERE month IS NOT NULL
UNION ALL
SELECT month, 'Debt', debt_folios_crore, coalesce(equity_folios_crore, 0.0),
  coalesce(equity_folios_crore, 0.0) + debt_folios_crore FROM c_folios WHERE month IS NOT NULL
UNION ALL
SELECT month, 'Hybrid', hybrid_folios_crore, coalesce(equity_folios_crore, 0.0) + coalesce(debt_folios_crore, 0.0),
  coalesce(equity_folios_crore, 0.0) + coalesce(debt_folios_crore, 0.0) + hybrid_folios_crore
FROM c_folios WHERE month IS NOT NULL
