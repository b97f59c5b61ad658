-- uses: clean_snapshots, silver_clean_dedup, labelled_silver, valid_videos, trend_scores
-- Videos, mean views and mean trend score per age bucket.
SELECT time_bucket, count(*) AS videos, avg(views::DOUBLE) AS avg_views, avg(trend_score) AS avg_trend_score
FROM trend_scores GROUP BY time_bucket
