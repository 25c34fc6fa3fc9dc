-- needs: c_sip
SELECT * FROM c_sip
