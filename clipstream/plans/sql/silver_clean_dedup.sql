-- uses: clean_snapshots
-- Each video's first cleaned snapshot under the silver total order.
SELECT video_id, title, channel, published_at, views, likes, niche, ingestion_time, processed_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY video_id
        ORDER BY ingestion_time ASC NULLS LAST, views DESC, likes DESC,
                 title ASC NULLS LAST, channel ASC NULLS LAST,
                 published_at ASC NULLS LAST, niche ASC NULLS LAST
    ) AS rn
    FROM clean_snapshots
)
WHERE rn = 1
