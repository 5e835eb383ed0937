-- uses: parse_numbers
WITH cells AS (
    UNPIVOT sheet_rows ON COLUMNS('^(biaya|pesanan|pendapatan|impresi|jumlah|tingkat|rasio)')
    INTO NAME column_name VALUE cell
), numbers AS (
    UNPIVOT parse_numbers ON COLUMNS(* EXCLUDE row_id) INTO NAME column_name VALUE number
)
SELECT row_id, column_name, sheet_name, cell, CASE
    WHEN regexp_matches(column_name, '^(tingkat|rasio)')
        THEN if(regexp_matches(cell, '[^0-9.,#%\t-\r\x85\pZ-]'), 'forbidden_character', NULL)
    WHEN regexp_matches(cell, '[^0-9.,#Rp\t-\r\x85\pZ-]') THEN 'forbidden_character'
    WHEN number IS NULL THEN 'no_number'
    END AS problem
FROM cells
LEFT JOIN numbers USING (row_id, column_name)
WHERE problem IS NOT NULL
    AND lower(regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) NOT IN ('', '-', 'nan', 'none', 'n/a')
