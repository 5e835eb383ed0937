-- uses: tab_day_counts
SELECT * EXCLUDE n_blank FROM tab_day_counts WHERE n_valid + n_error > 0
