-- uses: trend_scores
-- Per channel: videos, total views, mean views, mean engagement and mean trend score.
SELECT channel, count(*) AS videos, sum(views)::BIGINT AS total_views, avg(views::DOUBLE) AS avg_views,
       avg(engagement_rate) AS avg_engagement, avg(trend_score) AS avg_trend_score
FROM trend_scores GROUP BY channel
