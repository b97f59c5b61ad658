-- uses: trend_scores, tfidf_keywords
-- Per keyword: videos carrying it and their mean trend score.
SELECT k.keyword, count(*) AS videos, avg(t.trend_score) AS avg_trend_score
FROM tfidf_keywords k JOIN trend_scores t USING (video_id)
GROUP BY k.keyword
