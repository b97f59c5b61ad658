-- uses: trend_scores
-- Median velocity and engagement per niche, weekday and hour of publication.
SELECT niche, isodow(published_at)::INTEGER AS weekday, hour(published_at)::INTEGER AS hour, count(*) AS videos,
       median(view_velocity) AS median_velocity, median(engagement_rate) AS median_engagement
FROM trend_scores GROUP BY ALL
