-- uses: clean_snapshots
-- Per channel: videos and the views they gained between first and latest snapshot.
WITH s AS (SELECT * FROM clean_snapshots WHERE ingestion_time IS NOT NULL),
f AS (
    SELECT video_id, views AS first_views FROM (
        SELECT video_id, views, row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time, views) AS rn FROM s
    ) WHERE rn = 1
),
l AS (
    SELECT video_id, views AS last_views, channel FROM (
        SELECT video_id, views, channel,
               row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time DESC, views DESC, channel DESC NULLS LAST) AS rn
        FROM s
    ) WHERE rn = 1
)
SELECT l.channel, count(*) AS videos, sum(last_views - first_views)::BIGINT AS total_growth,
       avg((last_views - first_views)::DOUBLE) AS avg_growth, max(last_views - first_views) AS max_growth
FROM f JOIN l USING (video_id)
GROUP BY l.channel
