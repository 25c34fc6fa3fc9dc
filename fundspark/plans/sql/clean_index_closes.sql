-- needs: c_indices
SELECT * FROM c_indices
