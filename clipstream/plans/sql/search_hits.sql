-- Video ids of each search response at their 1-based positions.
WITH s AS (
    SELECT poll_id, niche, timezone('UTC', fetched_at) AS fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.items') END AS items
    FROM search_responses
), e AS (
    SELECT poll_id, niche, fetched_at, items, unnest(range(json_array_length(items)::BIGINT)) AS i
    FROM s WHERE json_type(items) = 'ARRAY'
)
SELECT poll_id, niche, fetched_at, (i + 1)::INTEGER AS position,
       json_extract_string(items, '$[' || i || '].id.videoId') AS video_id
FROM e
WHERE json_type(json_extract(items, '$[' || i || '].id.videoId')) = 'VARCHAR'
