-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- The ten highest-scoring videos of each niche.
SELECT niche, rank, video_id, views, trend_score FROM (
    SELECT niche, video_id, views, trend_score,
           row_number() OVER (PARTITION BY niche ORDER BY trend_score DESC NULLS LAST, video_id)::INTEGER AS rank
    FROM trend_scores
) WHERE rank <= 10
