-- uses: valid_rows
SELECT sheet_name, column_name, count(*) AS n_values, count(*) FILTER (number = 0) AS n_zero,
    count(*) FILTER (number % 1 <> 0) AS n_fractional, n_fractional = 0 AS all_integral, max(number) AS max_value
FROM (UNPIVOT valid_rows ON COLUMNS('^(biaya|pesanan|pendapatan|impresi|jumlah)') INTO NAME column_name VALUE number)
GROUP BY sheet_name, column_name
