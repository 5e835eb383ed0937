-- uses: silver_source, scaled_keys
SELECT *, silver_rows = raw_keys AS raw_ok, silver_rows + set_aside = ad_keys AS ok
FROM (
    SELECT (SELECT count(*) FROM silver_source) AS silver_rows,
        (SELECT count(*) FROM bronze_ads) AS bronze_rows,
        (SELECT count(DISTINCT (tanggal, toko, id_campaign, id_produk, id_video)) FROM bronze_ads) AS raw_keys,
        count(*) AS ad_keys, count(problem) AS set_aside
    FROM scaled_keys)
