-- uses: valid_videos, trend_scores, tfidf_keywords, keyword_metrics
-- Keywords numbered by mean views, highest first, ties by keyword.
SELECT row_number() OVER (ORDER BY avg_views DESC, keyword)::INTEGER AS rank, keyword, avg_views, avg_engagement
FROM keyword_metrics
