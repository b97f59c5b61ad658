-- uses: labelled_silver
-- Quarantined rows per rule and UTC ingestion day: stored rows plus the
-- rejections the next append would add.
WITH stored AS (
    SELECT video_id, title, channel, timezone('UTC', published_at) AS published_at, views, likes, niche,
           timezone('UTC', ingestion_time) AS ingestion_time, validation_error
    FROM quarantine_store
), fresh AS (
    SELECT l.video_id, l.title, l.channel, l.published_at, l.views, l.likes, l.niche, l.ingestion_time, l.validation_error
    FROM labelled_silver l
    WHERE l.validation_error IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM stored q
        WHERE q.video_id IS NOT DISTINCT FROM l.video_id AND q.title IS NOT DISTINCT FROM l.title
          AND q.channel IS NOT DISTINCT FROM l.channel AND q.published_at IS NOT DISTINCT FROM l.published_at
          AND q.views IS NOT DISTINCT FROM l.views AND q.likes IS NOT DISTINCT FROM l.likes
          AND q.niche IS NOT DISTINCT FROM l.niche AND q.ingestion_time IS NOT DISTINCT FROM l.ingestion_time
          AND q.validation_error IS NOT DISTINCT FROM l.validation_error
    )
)
SELECT validation_error, CAST(ingestion_time AS DATE) AS day, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM (SELECT * FROM stored UNION ALL SELECT * FROM fresh)
GROUP BY ALL
