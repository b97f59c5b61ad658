-- uses: trend_scores
-- Neighbouring title words that occur together more often than chance.
WITH chains AS (
    SELECT video_id, views, engagement_rate,
           string_split_regex(unnest(regexp_extract_all(title, '[\p{L}\p{N}_]{2,}(?: +[\p{L}\p{N}_]{2,})+')), ' +') AS words
    FROM trend_scores
), cases AS (
    SELECT DISTINCT video_id, views, engagement_rate, words[i] AS a, words[i + 1] AS b
    FROM chains, unnest(range(1, len(words))) AS r(i)
), pairs AS (
    SELECT a, b, count(*)::DOUBLE AS o11, avg(views::DOUBLE) AS avg_views, avg(engagement_rate) AS avg_engagement
    FROM cases GROUP BY a, b
), cells AS (
    SELECT *, sum(o11) OVER (PARTITION BY a) AS r1, sum(o11) OVER (PARTITION BY b) AS c1, sum(o11) OVER () AS n
    FROM pairs
), tables AS (
    SELECT *, [[o11, r1 * c1 / n], [r1 - o11, r1 * (n - c1) / n], [c1 - o11, (n - r1) * c1 / n],
               [n - r1 - c1 + o11, (n - r1) * (n - c1) / n]] AS cell
    FROM cells
)
SELECT a || ' ' || b AS phrase, o11::BIGINT AS videos,
       round(2 * list_sum(list_transform(cell, lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END)), 4) AS score,
       avg_views, avg_engagement
FROM tables
WHERE o11 >= 2 AND o11 > r1 * c1 / n
  AND a NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
  AND b NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
