-- uses: setup_outliers
SELECT * FROM setup_outliers
