-- uses: valid_videos
-- Distinct title words of each valid video, minus stop words.
SELECT DISTINCT video_id, keyword FROM (
    SELECT video_id, unnest(regexp_extract_all(title, '[\p{L}\p{N}_]{2,}')) AS keyword FROM valid_videos
) WHERE keyword NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
