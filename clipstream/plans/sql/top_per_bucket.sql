-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- The five highest-scoring videos of each age bucket.
SELECT time_bucket, rank, video_id, trend_score FROM (
    SELECT time_bucket, video_id, trend_score,
           row_number() OVER (PARTITION BY time_bucket ORDER BY trend_score DESC NULLS LAST, video_id)::INTEGER AS rank
    FROM trend_scores
) WHERE rank <= 5
