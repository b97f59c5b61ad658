-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos
-- Every valid video scored at 2026-12-01 00:00:00 UTC.
WITH h AS (
    SELECT *,
        likes::DOUBLE / nullif(views, 0)::DOUBLE AS engagement_rate,
        (epoch_us(TIMESTAMP '2026-12-01 00:00:00') // 1000000 - epoch_us(published_at) // 1000000)::DOUBLE / 3600.0::DOUBLE AS hours_since_publish
    FROM valid_videos
), m AS (
    SELECT *,
        views::DOUBLE / nullif(hours_since_publish, 0.0::DOUBLE) AS view_velocity,
        ln(views::DOUBLE + 1.0::DOUBLE) AS log_views,
        CASE WHEN hours_since_publish <= 1 THEN 'last_1h'
             WHEN hours_since_publish <= 6 THEN 'last_6h'
             WHEN hours_since_publish <= 24 THEN 'last_24h'
             ELSE 'older' END AS time_bucket
    FROM h
)
SELECT *, view_velocity * 0.5::DOUBLE + engagement_rate * 0.3::DOUBLE + log_views * 0.2::DOUBLE AS trend_score
FROM m
