-- One video event per details item.
WITH d AS (
    SELECT poll_id, niche, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_extract(body, '$.items') END AS items
    FROM details_responses
), e AS (
    SELECT poll_id, niche, fetched_at, unnest(range(json_array_length(items)::BIGINT)) AS i, items
    FROM d WHERE json_type(items) = 'ARRAY'
), x AS (
    SELECT poll_id, niche, fetched_at, i, json_extract(items, '$[' || i || ']') AS item FROM e
), f AS (
    SELECT poll_id, niche, fetched_at, i,
           json_extract_string(item, '$.id') AS video_id,
           json_extract_string(item, '$.snippet.title') AS title,
           json_extract_string(item, '$.snippet.channelTitle') AS channel,
           json_extract_string(item, '$.snippet.publishedAt') AS published_at,
           json_extract_string(item, '$.statistics.viewCount') AS vc,
           json_extract_string(item, '$.statistics.likeCount') AS lc
    FROM x
)
SELECT poll_id, (i + 1)::INTEGER AS position, video_id, title, channel, published_at,
       coalesce(CASE WHEN regexp_full_match(vc, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(vc) AS BIGINT) END, 0) AS views,
       coalesce(CASE WHEN regexp_full_match(lc, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(lc) AS BIGINT) END, 0) AS likes,
       niche,
       strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS ingestion_time
FROM f
