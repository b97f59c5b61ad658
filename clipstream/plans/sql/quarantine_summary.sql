-- uses: clean_snapshots, silver_clean_dedup, labelled_silver
-- Silver rows per validation outcome.
SELECT validation_error, count(*) AS n FROM labelled_silver GROUP BY validation_error
