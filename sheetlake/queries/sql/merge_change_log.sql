-- uses: merge_pairs
SELECT *
FROM (
    SELECT t.tanggal, t.toko, t.id_campaign, t.id_produk, t.id_video,
        unnest(['spend', 'orders_sku', 'cpo', 'revenue_gross', 'impressions', 'clicks']) AS column_name,
        unnest([t.spend, t.orders_sku, t.cpo, t.revenue_gross, t.impressions, t.clicks]) AS old_value,
        unnest([s.spend, s.orders_sku, s.cpo, s.revenue_gross, s.impressions, s.clicks]) AS new_value,
        t.run_id AS old_run_id, s.run_id AS new_run_id
    FROM merge_pairs
    WHERE action = 'update')
WHERE old_value IS DISTINCT FROM new_value
