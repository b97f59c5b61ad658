-- uses: valid_videos, trend_scores, tfidf_keywords, keyword_metrics
-- Keyword metrics with '#keyword'.
SELECT keyword, avg_views, avg_engagement, '#' || keyword AS hashtag FROM keyword_metrics
