-- uses: clean_snapshots, silver_clean_dedup, labelled_silver
-- Silver rows that pass every validation rule.
SELECT * EXCLUDE (validation_error) FROM labelled_silver WHERE validation_error IS NULL
