-- uses: clean_snapshots
-- Each video's span with the most views beyond its average pace, from all pairs of snapshots.
WITH s AS (
    SELECT video_id, epoch_us(ingestion_time) AS moment, max(views) AS views
    FROM clean_snapshots WHERE ingestion_time IS NOT NULL GROUP BY ALL
), v AS (
    SELECT video_id, max(moment) - min(moment) AS duration, arg_max(views, moment) - arg_min(views, moment) AS gain FROM s GROUP BY video_id
), spans AS (
    SELECT a.video_id, a.moment AS start, b.moment AS stop, b.views - a.views AS gained, duration,
           (b.views - a.views)::HUGEINT * duration - gain::HUGEINT * (b.moment - a.moment) AS excess
    FROM s a JOIN s b ON a.video_id = b.video_id AND a.moment < b.moment JOIN v ON v.video_id = a.video_id
), best AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY excess DESC, start, stop) AS rn FROM spans WHERE excess > 0
)
SELECT video_id, make_timestamp(start) AS surge_start, make_timestamp(stop) AS surge_end, gained AS views_gained,
       ((2 * excess + duration) // (2 * duration::HUGEINT))::BIGINT AS excess_views
FROM best WHERE rn = 1
