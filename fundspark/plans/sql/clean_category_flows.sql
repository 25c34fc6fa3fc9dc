-- needs: c_flows
SELECT * FROM c_flows
