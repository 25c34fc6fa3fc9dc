-- needs: i_positions
SELECT * FROM i_positions
