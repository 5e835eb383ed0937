SELECT id_video, sum(impressions)::BIGINT AS impressions, count(DISTINCT tanggal) AS n_days,
    sum(COLUMNS('^vtr_') * impressions) / sum(CASE WHEN COLUMNS('^vtr_') IS NOT NULL THEN impressions END)
FROM silver_ads
WHERE impressions > 0 AND id_video NOT IN ('', '-', 'N/A')
GROUP BY id_video
