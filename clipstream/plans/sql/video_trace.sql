-- uses: search_hits, flatten_details, bronze_rows, clean_snapshots, labelled_silver, trend_scores
-- The stages that have each video, and the last of them.
WITH seen AS (
    SELECT video_id, 1 AS stage FROM search_hits UNION SELECT video_id, 2 FROM flatten_details
    UNION SELECT video_id, 3 FROM bronze_rows UNION SELECT video_id, 4 FROM video_snapshots
    UNION SELECT video_id, 5 FROM clean_snapshots UNION SELECT video_id, 6 FROM quarantine_store
    UNION SELECT video_id, 6 FROM labelled_silver WHERE validation_error IS NOT NULL
    UNION SELECT video_id, 7 FROM trend_scores
)
SELECT video_id, bool_or(stage = 1) AS searched, bool_or(stage = 2) AS detailed, bool_or(stage = 3) AS delivered,
       bool_or(stage = 4) AS stored, bool_or(stage = 5) AS cleaned, bool_or(stage = 6) AS quarantined,
       bool_or(stage = 7) AS trending,
       ['searched', 'detailed', 'delivered', 'stored', 'cleaned', 'quarantined', 'trending'][max(stage)] AS last_stage
FROM seen WHERE video_id IS NOT NULL
GROUP BY video_id
