-- uses: valid_videos, tfidf_keywords
-- Valid videos per kept keyword.
SELECT keyword, count(*) AS videos FROM tfidf_keywords GROUP BY keyword
