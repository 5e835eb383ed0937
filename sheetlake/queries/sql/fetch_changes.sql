-- uses: sheet_ingest
WITH keyed AS (
    SELECT sheet_name, fetched_at, [tanggal, toko, id_campaign, id_produk, id_video] AS typed_key,
        list_sort(list([*COLUMNS('^(biaya|pesanan|pendapatan|impresi|jumlah)')])) AS figures
    FROM sheet_ingest GROUP BY 1, 2, 3
), pairs AS (
    SELECT sheet_name, fetched_at,
        lag(fetched_at) OVER (PARTITION BY sheet_name ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT sheet_name, fetched_at FROM keyed)
), compared AS (
    SELECT p.*, typed_key,
        any_value(figures) FILTER (k.fetched_at = p.previous_fetched_at) AS earlier,
        any_value(figures) FILTER (k.fetched_at = p.fetched_at) AS later
    FROM pairs p
    JOIN keyed k ON k.sheet_name = p.sheet_name AND k.fetched_at IN (p.previous_fetched_at, p.fetched_at)
    WHERE previous_fetched_at IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT sheet_name, fetched_at, previous_fetched_at,
    count(*) FILTER (earlier IS NULL) AS added_keys, count(*) FILTER (later IS NULL) AS removed_keys,
    count(*) FILTER (earlier <> later) AS edited_keys, count(*) FILTER (earlier = later) AS same_keys
FROM compared
GROUP BY 1, 2, 3
