-- needs: c_trades
WITH s AS (SELECT * FROM c_trades WHERE transaction_type = 'Sip' AND transaction_date IS NOT NULL),
p AS (SELECT investor_id, amfi_code, min(transaction_date) AS first_sip, max(transaction_date) AS last_sip,
        count(*) AS sip_count FROM s GROUP BY investor_id, amfi_code)
SELECT investor_id, amfi_code, first_sip, last_sip, sip_count,
  CAST(date_diff('day', last_sip, (SELECT max(transaction_date) FROM s)) AS INTEGER) AS days_since_last
FROM p WHERE date_diff('day', last_sip, (SELECT max(transaction_date) FROM s)) > 90 AND sip_count >= 3
