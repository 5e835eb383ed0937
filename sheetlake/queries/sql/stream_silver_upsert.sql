-- uses: silver_source
SELECT * FROM silver_source
