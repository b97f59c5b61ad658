-- uses: tfidf_keywords
-- Keywords that occur on the same videos, most frequent first.
WITH n AS (SELECT keyword, count(*) AS total FROM tfidf_keywords GROUP BY keyword),
p AS (
    SELECT a.keyword, b.keyword AS other, count(*) AS videos
    FROM tfidf_keywords a JOIN tfidf_keywords b ON a.video_id = b.video_id AND a.keyword <> b.keyword
    GROUP BY ALL
)
SELECT '#' || p.keyword AS hashtag, '#' || p.other AS related, videos, videos / k.total AS share,
       row_number() OVER (PARTITION BY p.keyword ORDER BY videos DESC, o.total, p.other)::INTEGER AS rank
FROM p JOIN n k ON k.keyword = p.keyword JOIN n o ON o.keyword = p.other
