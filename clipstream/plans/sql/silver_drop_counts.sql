-- uses: clean_snapshots
-- Bronze rows by why silver drops or keeps them.
WITH reasons AS (
    SELECT CASE
        WHEN video_id IS NULL THEN 'null_video_id'
        WHEN views IS NULL OR views < 0 THEN 'bad_views'
        WHEN likes IS NULL OR likes < 0 THEN 'bad_likes'
    END AS reason
    FROM video_snapshots
),
clean AS (
    SELECT CASE WHEN row_number() OVER (PARTITION BY video_id) = 1 THEN 'kept' ELSE 'duplicate' END AS reason
    FROM clean_snapshots
)
SELECT reason, count(*) AS n
FROM (SELECT reason FROM reasons WHERE reason IS NOT NULL UNION ALL SELECT reason FROM clean)
GROUP BY reason
