-- uses: trend_scores, tfidf_keywords
-- Per keyword and UTC publish day: videos and their mean view velocity.
SELECT k.keyword, CAST(t.published_at AS DATE) AS day, count(*) AS videos, avg(t.view_velocity) AS avg_view_velocity
FROM tfidf_keywords k JOIN trend_scores t USING (video_id)
GROUP BY ALL
