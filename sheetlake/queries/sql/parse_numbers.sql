WITH digits AS (
    SELECT row_id, regexp_replace(COLUMNS('^(biaya|pesanan|pendapatan|impresi|jumlah)'), '[^0-9,]', '', 'g')
    FROM sheet_rows
)
SELECT row_id,
    CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE row_id), '0*[0-9]{1,18}(,[0-9]*)?|,[0-9]+')
         THEN replace(COLUMNS(* EXCLUDE row_id), ',', '.')::DECIMAL(38, 9) END
FROM digits
