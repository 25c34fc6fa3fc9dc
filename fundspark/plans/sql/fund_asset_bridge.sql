-- needs: i_priced, c_nav
WITH t AS (SELECT amfi_code, date_trunc('month', transaction_date) AS m,
             CASE WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE amount_inr END AS a, price FROM i_priced),
n AS (SELECT amfi_code, date_trunc('month', nav_date) AS m, arg_max(nav, nav_date) AS nav FROM c_nav GROUP BY ALL),
c AS (SELECT n.amfi_code, n.m, any_value(n.nav) AS nav, sum(t.a / t.price) AS units,
        coalesce(sum(t.a) FILTER (t.m = n.m), 0) AS flow
      FROM n JOIN t ON t.amfi_code = n.amfi_code AND t.m <= n.m GROUP BY n.amfi_code, n.m),
v AS (SELECT *, units * nav AS closing, coalesce(lag(units * nav) OVER (PARTITION BY amfi_code ORDER BY m), 0) AS opening FROM c)
SELECT amfi_code, CAST(m AS DATE) AS month, units AS closing_units, round_even(opening, 2) AS opening_value,
  CAST(flow AS BIGINT) AS net_flow, round_even(closing - opening - flow, 2) AS market_effect, round_even(closing, 2) AS closing_value
FROM v
