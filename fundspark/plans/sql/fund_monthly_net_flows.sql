-- needs: c_trades
SELECT amfi_code, month, purchases, redemptions, purchases - redemptions AS net_flow, trades FROM (
  SELECT amfi_code, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('Sip', 'Lumpsum')), 0) AS BIGINT) AS purchases,
    CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS BIGINT) AS redemptions,
    count(*) AS trades
  FROM c_trades WHERE transaction_date IS NOT NULL GROUP BY 1, 2)
