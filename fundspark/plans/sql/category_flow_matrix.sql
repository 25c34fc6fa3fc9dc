-- needs: c_flows
SELECT category, month, strftime(month, '%b %Y') AS month_label, net_inflow_crore
FROM c_flows WHERE month IS NOT NULL
