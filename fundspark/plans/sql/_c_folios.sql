-- Cleaned folio counts, exact repeats removed.
SELECT DISTINCT
  CASE WHEN regexp_full_match(month, '\d{4}-\d{2}') THEN TRY_CAST(month || '-01' AS DATE) END AS month,
  CASE WHEN regexp_full_match(regexp_replace(total_folios_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(total_folios_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_folios_crore,
  CASE WHEN regexp_full_match(regexp_replace(equity_folios_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(equity_folios_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS equity_folios_crore,
  CASE WHEN regexp_full_match(regexp_replace(debt_folios_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(debt_folios_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS debt_folios_crore,
  CASE WHEN regexp_full_match(regexp_replace(hybrid_folios_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(hybrid_folios_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS hybrid_folios_crore,
  CASE WHEN regexp_full_match(regexp_replace(others_folios_crore, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(others_folios_crore, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS others_folios_crore
FROM folio_counts
