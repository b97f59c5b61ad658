-- uses: search_hits, flatten_details
-- Detail events of the videos the same poll's search returned.
SELECT * FROM flatten_details f
WHERE EXISTS (SELECT 1 FROM search_hits h WHERE h.poll_id = f.poll_id AND h.video_id = f.video_id)
