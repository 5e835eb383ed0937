-- uses: row_triage, parse_ratios
WITH cells AS (
    UNPIVOT (FROM sheet_rows WHERE row_id IN (SELECT row_id FROM row_triage WHERE outcome = 'valid'))
    ON COLUMNS('^(biaya|pesanan|pendapatan|impresi|jumlah|roi|tingkat|rasio)') INTO NAME column_name VALUE cell
), rates AS (
    UNPIVOT (FROM parse_ratios AS typed (
        row_id, roi, tingkat_klik_iklan_produk, rasio_konversi_iklan, rasio_tayang_video_iklan_2_detik,
        rasio_tayang_video_iklan_6_detik, rasio_tayang_video_iklan_25, rasio_tayang_video_iklan_50,
        rasio_tayang_video_iklan_75, rasio_tayang_video_iklan_100))
    ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE rate
), kinds AS (
    SELECT *, CASE
        WHEN column_name = 'roi' THEN if(contains(cell, ',') AND rate IS NOT NULL, 'comma_dropped', NULL)
        WHEN regexp_matches(column_name, '^(tingkat|rasio)') THEN if(rate IS NULL, 'rate_lost', NULL)
        WHEN regexp_matches(cell, '^\D*-') THEN 'sign_lost'
        WHEN regexp_matches(cell, '(?s),.*\.|\.\d{0,2}(\D|$)|\.\d{4}') THEN 'dot_decimal'
        END AS kind
    FROM cells LEFT JOIN rates USING (row_id, column_name)
    WHERE regexp_matches(cell, '\d')
)
SELECT sheet_name, column_name, kind, count(*) AS n_cells, min(row_id) AS first_row_id
FROM kinds
WHERE kind IS NOT NULL
GROUP BY ALL
