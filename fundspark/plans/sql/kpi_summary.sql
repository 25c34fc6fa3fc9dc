-- needs: c_aum, c_sip, c_folios, c_funds, c_trades
SELECT
  (SELECT CAST(round_even(sum(CAST(aum_lakh_crore AS DECIMAL(38,10))) FILTER (WHERE year(date) = 2025), 1) AS DOUBLE) + 0.0 FROM c_aum) AS total_aum_lakh_crore,
  (SELECT max(sip_inflow_crore) FROM c_sip) AS sip_inflow_latest_crore,
  (SELECT max(total_folios_crore) FROM c_folios) AS total_folios_crore,
  (SELECT count(*) FROM c_funds) AS total_schemes,
  (SELECT count(DISTINCT investor_id) FROM c_trades) AS total_investors,
  (SELECT count(*) FROM c_trades) AS total_tx
