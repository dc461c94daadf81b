"""DuckDB reference SQL for the jobs in :mod:`layerwatch.streaming.closing`."""

RUN_CLOSINGS_SQL = """
WITH sent AS (SELECT DISTINCT * FROM batch_dispatches),
runs AS (
    SELECT bench_id, greatest(count(*) - 2 * count(DISTINCT (print_id, tile_id)), 0) AS expected
    FROM sent GROUP BY bench_id),
posts AS (
    SELECT bench_id, batch_id, post_id,
           CASE WHEN received_at >= sent_at THEN (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 END AS latency
    FROM result_posts JOIN sent USING (bench_id, batch_id) WHERE query_no = 0),
firsts AS (
    SELECT bench_id, min(post_id) AS closed_by,
           row_number() OVER (PARTITION BY bench_id ORDER BY min(post_id)) AS expected
    FROM posts GROUP BY bench_id, batch_id),
closings AS (FROM runs LEFT JOIN firsts USING (bench_id, expected)),
batches AS (
    SELECT bench_id, expected = 0 OR coalesce(post_id > closed_by, false) AS late, batch_id,
           count(*) AS posts, min(latency) AS latency
    FROM posts JOIN closings USING (bench_id) GROUP BY ALL)
SELECT bench_id, expected, count(*) FILTER (NOT late) AS answered, expected = 0 OR closed_by IS NOT NULL AS closed,
       closed_by, coalesce(sum(posts) FILTER (late), 0)::BIGINT AS late_posts,
       avg(latency) FILTER (NOT late) AS latency_mean, max(latency) FILTER (NOT late) AS latency_max
FROM closings LEFT JOIN batches USING (bench_id) GROUP BY bench_id, expected, closed_by
"""
