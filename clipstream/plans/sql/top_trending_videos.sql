-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- The ten highest trend scores.
SELECT row_number() OVER (ORDER BY trend_score DESC NULLS LAST, video_id)::INTEGER AS rank,
       video_id, title, channel, views, likes, trend_score
FROM trend_scores
ORDER BY trend_score DESC NULLS LAST, video_id
LIMIT 10
