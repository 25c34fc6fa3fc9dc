-- needs: c_funds
SELECT * FROM c_funds
