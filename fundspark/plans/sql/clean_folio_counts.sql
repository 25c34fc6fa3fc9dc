-- needs: c_folios
SELECT * FROM c_folios
