-- uses: keyed_valid_rows, keyed_bronze, keyed_silver
SELECT ad_key['toko'] AS toko, ad_key['tanggal'] AS tanggal,
    count(in_sheet) AS sheet_keys, count(in_bronze) AS bronze_keys, count(in_silver) AS silver_keys,
    count(in_sheet) FILTER (in_bronze IS NULL) AS not_in_bronze,
    count(in_bronze) FILTER (in_silver IS NULL) AS not_in_silver,
    coalesce(sum(in_silver - 1), 0)::BIGINT AS silver_surplus
FROM (SELECT ad_key, count(*) AS in_sheet FROM keyed_valid_rows GROUP BY ad_key)
FULL JOIN (SELECT ad_key, count(*) AS in_bronze FROM keyed_bronze GROUP BY ad_key) USING (ad_key)
FULL JOIN (SELECT ad_key, count(*) AS in_silver FROM keyed_silver GROUP BY ad_key) USING (ad_key)
GROUP BY 1, 2
