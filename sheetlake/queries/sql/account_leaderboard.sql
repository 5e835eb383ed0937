SELECT *, rank() OVER best_first AS revenue_rank,
    sum(revenue_gross) OVER best_first / nullif(sum(revenue_gross) OVER (), 0) AS cumulative_share
FROM (
    SELECT akun_tiktok, count(DISTINCT toko) AS n_shops, count(DISTINCT id_video) AS n_videos,
        sum(spend) AS spend, sum(coalesce(revenue_gross, 0)) AS revenue_gross
    FROM silver_ads
    WHERE akun_tiktok NOT IN ('', '-', 'N/A')
    GROUP BY akun_tiktok)
WINDOW best_first AS (ORDER BY revenue_gross DESC)
