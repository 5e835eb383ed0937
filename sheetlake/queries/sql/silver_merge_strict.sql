-- uses: scaled_keys
SELECT ad_key.toko AS toko, ad_key.tanggal AS tanggal, problem, count(*) AS n_keys, n_rules
FROM scaled_keys
WHERE problem IS NOT NULL
GROUP BY ALL
