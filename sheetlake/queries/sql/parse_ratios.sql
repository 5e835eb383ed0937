WITH texts AS (
    SELECT row_id,
        regexp_replace(roi, '[^0-9.-]', '', 'g') AS roi,
        regexp_replace(tingkat_klik_iklan_produk, '%|[\t-\r\x85\pZ]', '', 'g') AS ctr,
        regexp_replace(rasio_konversi_iklan, '%|[\t-\r\x85\pZ]', '', 'g') AS cvr,
        replace(regexp_replace(COLUMNS('video_iklan_(\d)_detik$'), '[^0-9,.-]', '', 'g'), ',', '.') AS "vtr_\1s",
        replace(regexp_replace(COLUMNS('video_iklan_(\d+)$'), '[^0-9,.-]', '', 'g'), ',', '.') AS "vtr_\1"
    FROM sheet_rows
), numbers AS (
    SELECT row_id,
        CASE WHEN regexp_full_match(COLUMNS('^(roi|ctr|cvr|vtr_)'), '[+-]?(\d+\.?\d*|\.\d+)')
             THEN COLUMNS('^(roi|ctr|cvr|vtr_)')::DOUBLE END
    FROM texts
)
SELECT row_id, roi, COLUMNS('^(ctr|cvr|vtr_)') / 100 FROM numbers
