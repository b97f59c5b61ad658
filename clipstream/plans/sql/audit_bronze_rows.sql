-- Every raw bronze row, converted, labelled with its first broken rule.
WITH converted AS (
    SELECT
        video_id,
        trim(lower(replace(regexp_replace(title, '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'), 'İ', 'i̇')), ' ') AS title,
        trim(channel, ' ') AS channel,
        CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(published_at, '(Z|[+-]\d{2}:\d{2})$') THEN published_at ELSE published_at || 'Z' END AS TIMESTAMPTZ))
        END AS published_at,
        views,
        likes,
        niche,
        CASE WHEN regexp_full_match(ingestion_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN timezone('UTC', try_cast(CASE WHEN regexp_matches(ingestion_time, '(Z|[+-]\d{2}:\d{2})$') THEN ingestion_time ELSE ingestion_time || 'Z' END AS TIMESTAMPTZ))
        END AS ingestion_time,
        TIMESTAMP '2026-12-01 00:00:00' AS processed_time
    FROM video_snapshots
)
SELECT *,
    CASE
        WHEN video_id IS NULL THEN 'missing_video_id'
        WHEN title IS NULL THEN 'missing_title'
        WHEN views < 0 THEN 'negative_views'
        WHEN likes < 0 THEN 'negative_likes'
        WHEN published_at IS NULL THEN 'missing_published_at'
        WHEN views IS NULL THEN 'missing_views'
        WHEN likes IS NULL THEN 'missing_likes'
    END AS validation_error
FROM converted
