-- needs: c_funds
-- One scheme name per code: the smallest.
SELECT amfi_code, min(scheme_name) AS scheme_name FROM c_funds GROUP BY amfi_code
