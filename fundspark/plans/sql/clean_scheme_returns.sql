-- needs: c_perf
SELECT * FROM c_perf
