-- uses: search_hits, flatten_details, details_for_hits
-- First detail event of each video not yet stored in bronze.
SELECT poll_id, position, video_id, title, channel, published_at, views, likes, niche, ingestion_time FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY ingestion_time, poll_id, position) AS rn
    FROM details_for_hits
) WHERE rn = 1
  AND video_id NOT IN (SELECT video_id FROM video_snapshots WHERE video_id IS NOT NULL)
