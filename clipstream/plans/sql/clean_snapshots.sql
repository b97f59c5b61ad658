-- Bronze rows cleaned as silver does before dedup.
-- Lowercasing follows the locale-independent Unicode mapping: a final capital
-- sigma becomes 'ς' and 'İ' becomes 'i' + U+0307, which DuckDB's lower() does
-- not do by itself.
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
WHERE video_id IS NOT NULL AND views >= 0 AND likes >= 0
