-- uses: clean_snapshots, silver_clean_dedup
-- The ten most-viewed silver videos of each niche.
SELECT niche, rank, video_id, title, views FROM (
    SELECT niche, video_id, title, views,
           row_number() OVER (PARTITION BY niche ORDER BY views DESC, video_id)::INTEGER AS rank
    FROM silver_clean_dedup
) WHERE rank <= 10
