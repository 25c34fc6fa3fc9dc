-- needs: c_trades, c_nav
-- Known-type dated trades priced at the fund's NAV on the latest date on or before the trade.
SELECT t.*, n.nav AS price FROM
  (SELECT * FROM c_trades WHERE transaction_date IS NOT NULL
     AND transaction_type IN ('Sip', 'Lumpsum', 'Redemption')) t
ASOF JOIN c_nav n ON t.amfi_code = n.amfi_code AND t.transaction_date >= n.nav_date
