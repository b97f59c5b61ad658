-- uses: valid_videos
-- Each valid video's three best TF-IDF keywords over all valid titles.
WITH words AS (
    SELECT video_id, unnest(regexp_extract_all(title, '[\p{L}\p{N}_]{2,}')) AS keyword FROM valid_videos
), tf AS (
    SELECT video_id, keyword, count(*) AS tf FROM words
    WHERE keyword NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
    GROUP BY video_id, keyword
), df AS (
    SELECT keyword, count(*) AS df FROM tf GROUP BY keyword
), scored AS (
    SELECT tf.video_id, tf.keyword,
           round(tf.tf::DOUBLE * (ln((1.0::DOUBLE + (SELECT count(*) FROM valid_videos)::DOUBLE) / (1.0::DOUBLE + df.df::DOUBLE)) + 1.0::DOUBLE), 4) AS score
    FROM tf JOIN df USING (keyword)
)
SELECT video_id, keyword, rank, score FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY score DESC, keyword)::INTEGER AS rank FROM scored
) WHERE rank <= 3
