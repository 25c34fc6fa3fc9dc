-- needs: c_nav
SELECT * FROM c_nav
