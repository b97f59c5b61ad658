-- uses: search_hits, flatten_details, details_for_hits
-- Each video's event from the first poll that returned it.
SELECT poll_id, video_id, title, channel, published_at, views, likes, niche, ingestion_time FROM (
    SELECT h.*, row_number() OVER (PARTITION BY h.video_id ORDER BY d.fetched_at, h.poll_id, h.position) AS rn
    FROM details_for_hits h JOIN details_responses d USING (poll_id)
) WHERE rn = 1
