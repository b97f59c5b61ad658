-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- The ten highest engagement rates.
SELECT row_number() OVER (ORDER BY engagement_rate DESC NULLS LAST, video_id)::INTEGER AS rank,
       video_id, title, channel, views, likes, engagement_rate
FROM trend_scores
ORDER BY engagement_rate DESC NULLS LAST, video_id
LIMIT 10
