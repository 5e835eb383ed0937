-- uses: latest_snapshot
WITH ad_days AS (
    SELECT * REPLACE (upper(regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS status)
    FROM latest_snapshot
), marked AS (
    SELECT *,
        lag(tanggal + 1) OVER ad IS DISTINCT FROM tanggal OR lag(status) OVER ad IS DISTINCT FROM status AS is_start
    FROM ad_days
    WINDOW ad AS (PARTITION BY toko, id_campaign, id_produk, id_video ORDER BY tanggal)
), numbered AS (
    SELECT *, count_if(is_start) OVER (PARTITION BY toko, id_campaign, id_produk, id_video ORDER BY tanggal) AS spell
    FROM marked
)
SELECT toko, id_campaign, id_produk, id_video, min(tanggal) AS first_day, max(tanggal) AS last_day, status,
    count(*) AS n_days, sum(impresi_iklan_produk)::BIGINT AS impressions
FROM numbered
GROUP BY toko, id_campaign, id_produk, id_video, status, spell
