-- uses: trend_scores
-- Per niche: videos, mean views, mean engagement and mean trend score.
SELECT niche, count(*) AS videos, avg(views::DOUBLE) AS avg_views,
       avg(engagement_rate) AS avg_engagement, avg(trend_score) AS avg_trend_score
FROM trend_scores GROUP BY niche
