-- uses: clean_snapshots
-- Per UTC ingestion day, each niche's share of snapshots and of distinct videos.
WITH s AS (SELECT ingestion_time::DATE AS day, niche, video_id FROM clean_snapshots),
d AS (SELECT day, count(*) AS n, count(DISTINCT video_id) AS v FROM s GROUP BY day)
SELECT s.day, s.niche, count(*) AS snapshots, count(DISTINCT s.video_id) AS videos,
       count(*) / any_value(d.n) AS snapshot_share, count(DISTINCT s.video_id) / any_value(d.v) AS video_share
FROM s JOIN d ON s.day IS NOT DISTINCT FROM d.day
GROUP BY s.day, s.niche
