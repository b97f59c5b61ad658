-- One bronze row per message: the JSON value parsed against the eight-field
-- event schema.  Counters must be JSON integers; anything unparseable gives
-- a row of NULLs.
WITH m AS (
    SELECT CASE WHEN json_valid(try(decode(value))) AND json_type(try(decode(value))) = 'OBJECT'
                THEN try(decode(value))::JSON END AS j
    FROM video_messages
)
SELECT
    json_extract_string(j, '$.video_id') AS video_id,
    json_extract_string(j, '$.title') AS title,
    json_extract_string(j, '$.channel') AS channel,
    json_extract_string(j, '$.published_at') AS published_at,
    CASE WHEN json_type(j, '$.views') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.views') AS BIGINT) END AS views,
    CASE WHEN json_type(j, '$.likes') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(j, '$.likes') AS BIGINT) END AS likes,
    json_extract_string(j, '$.niche') AS niche,
    json_extract_string(j, '$.ingestion_time') AS ingestion_time
FROM m
