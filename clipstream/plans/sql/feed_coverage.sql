-- uses: search_hits, flatten_details
-- Per poll: videos searched, how many got a details item, how many are new to bronze.
WITH hits AS (SELECT DISTINCT poll_id, video_id FROM search_hits),
details AS (SELECT DISTINCT poll_id, video_id FROM flatten_details WHERE video_id IS NOT NULL),
seen AS (SELECT DISTINCT video_id FROM video_snapshots WHERE video_id IS NOT NULL),
per_poll AS (
    SELECT h.poll_id, count(*) AS searched,
           count(d.video_id) AS with_details,
           count(*) FILTER (WHERE s.video_id IS NULL) AS new_videos
    FROM hits h
    LEFT JOIN details d ON d.poll_id = h.poll_id AND d.video_id = h.video_id
    LEFT JOIN seen s ON s.video_id = h.video_id
    GROUP BY h.poll_id
)
SELECT r.poll_id, r.niche, timezone('UTC', r.fetched_at) AS fetched_at,
       coalesce(p.searched, 0) AS searched, coalesce(p.with_details, 0) AS with_details,
       coalesce(p.new_videos, 0) AS new_videos
FROM search_responses r LEFT JOIN per_poll p USING (poll_id)
