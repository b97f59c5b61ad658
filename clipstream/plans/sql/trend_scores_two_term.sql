-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- The alternative two-term score.
SELECT video_id, view_velocity * 0.6::DOUBLE + engagement_rate * 0.4::DOUBLE AS trend_score FROM trend_scores
