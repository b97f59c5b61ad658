-- uses: valid_videos, trend_scores, tfidf_keywords
-- Mean views and mean engagement of the videos carrying each keyword.
SELECT k.keyword, avg(t.views::DOUBLE) AS avg_views, avg(t.engagement_rate) AS avg_engagement
FROM tfidf_keywords k JOIN trend_scores t USING (video_id)
GROUP BY k.keyword
