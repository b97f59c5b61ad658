-- uses: search_hits
-- Each niche's chart compared with its previous poll.
WITH c AS (
    SELECT h.poll_id, h.niche, r.fetched_at, h.video_id, min(h.position) AS position
    FROM search_hits h JOIN search_responses r USING (poll_id) GROUP BY ALL
),
p AS (
    SELECT poll_id, niche, lag(poll_id) OVER (PARTITION BY niche ORDER BY fetched_at, poll_id) AS previous
    FROM (SELECT DISTINCT poll_id, niche, fetched_at FROM c)
),
v AS (
    SELECT p.poll_id, p.niche, p.previous, c.video_id FROM p JOIN c USING (poll_id)
    UNION
    SELECT p.poll_id, p.niche, p.previous, c.video_id FROM p JOIN c ON c.poll_id = p.previous
)
SELECT v.poll_id, v.niche, v.video_id, a.position, b.position AS previous_position,
       CASE WHEN b.position IS NULL THEN 'new' WHEN a.position IS NULL THEN 'out' WHEN a.position < b.position THEN 'up'
            WHEN a.position > b.position THEN 'down' ELSE 'same' END AS move
FROM v LEFT JOIN c a ON a.poll_id = v.poll_id AND a.video_id = v.video_id
LEFT JOIN c b ON b.poll_id = v.previous AND b.video_id = v.video_id
