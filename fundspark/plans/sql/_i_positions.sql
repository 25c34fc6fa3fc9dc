-- needs: i_priced, c_nav
WITH last AS (SELECT amfi_code, arg_max(nav, nav_date) AS last_nav FROM c_nav GROUP BY amfi_code),
p AS (SELECT investor_id, amfi_code,
        sum(CASE WHEN transaction_type = 'Redemption' THEN -1 ELSE 1 END * amount_inr / price) AS units,
        CAST(sum(CASE WHEN transaction_type = 'Redemption' THEN -amount_inr ELSE amount_inr END) AS BIGINT) AS invested
      FROM i_priced GROUP BY investor_id, amfi_code)
SELECT p.investor_id, p.amfi_code, p.units, p.invested, p.units * l.last_nav AS value
FROM p JOIN last l USING (amfi_code)
