SELECT * EXCLUDE parts,
    {tanggal: tanggal::DATE, toko: parts[1], id_campaign: parts[2], id_produk: parts[3],
     id_video: coalesce(parts[4], '')} AS ad_key
FROM (
    SELECT *, [
        upper(regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        FOR part IN [toko, id_campaign, id_produk, id_video]] AS parts
    FROM bronze_ads)
