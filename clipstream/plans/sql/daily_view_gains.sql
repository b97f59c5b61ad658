-- uses: clean_snapshots
-- Each video's last counters of every day, and their gain since its previous day.
WITH s AS (
    SELECT video_id, ingestion_time::DATE AS day, views, likes,
           row_number() OVER (PARTITION BY video_id, ingestion_time::DATE ORDER BY ingestion_time DESC, views DESC, likes DESC) AS rn
    FROM clean_snapshots WHERE ingestion_time IS NOT NULL
)
SELECT video_id, day, views, likes, lag(day) OVER w AS previous_day,
       views - lag(views) OVER w AS views_gained, likes - lag(likes) OVER w AS likes_gained
FROM s WHERE rn = 1
WINDOW w AS (PARTITION BY video_id ORDER BY day)
