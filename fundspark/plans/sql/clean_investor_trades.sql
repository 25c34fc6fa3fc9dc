-- needs: c_trades
SELECT * FROM c_trades
