-- uses: clean_snapshots, silver_clean_dedup
-- The five expectations over silver.
WITH t AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE video_id IS NULL) AS u_id,
        count(*) FILTER (WHERE title IS NULL) AS u_title,
        count(*) FILTER (WHERE views < 0) AS u_views, count(views) AS d_views,
        count(*) FILTER (WHERE likes < 0) AS u_likes, count(likes) AS d_likes,
        count(*) FILTER (WHERE published_at IS NULL) AS u_pub
    FROM silver_clean_dedup
)
SELECT rule, column_name, element_count, unexpected_count,
       CASE WHEN d > 0 THEN unexpected_count * 100.0::DOUBLE / d END AS unexpected_percent,
       unexpected_count = 0 AS success
FROM (
    SELECT 'not_null' AS rule, 'video_id' AS column_name, n AS element_count, u_id AS unexpected_count, n AS d FROM t
    UNION ALL SELECT 'not_null', 'title', n, u_title, n FROM t
    UNION ALL SELECT 'between', 'views', n, u_views, d_views FROM t
    UNION ALL SELECT 'between', 'likes', n, u_likes, d_likes FROM t
    UNION ALL SELECT 'not_null', 'published_at', n, u_pub, n FROM t
)
