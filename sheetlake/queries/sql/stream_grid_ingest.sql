-- uses: sheet_ingest
SELECT * FROM sheet_ingest
