-- needs: c_holdings
SELECT * FROM c_holdings
