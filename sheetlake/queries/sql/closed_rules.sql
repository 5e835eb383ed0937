SELECT upper(regexp_replace(toko, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS toko, start_date,
    coalesce(end_date, DATE '9999-12-31') AS end_date, scale_factor, coalesce(scale_factor, 1) AS factor
FROM scaling_rules
