"""DuckDB SQL for the expected output of :mod:`layerwatch.streaming.monitors` after the full logs are processed."""

RUN_PROGRESS_SQL = """
WITH posted AS (SELECT bench_id, batch_id, count(*) AS n FROM result_posts WHERE query_no = 0 GROUP BY ALL)
SELECT bench_id, count(*) AS sent,
       (SELECT coalesce(sum(n), 0)::BIGINT FROM posted p WHERE p.bench_id = d.bench_id) AS posts,
       count(n) AS answered, greatest(count(*) - 2 * count(DISTINCT (print_id, tile_id)), 0) AS expected,
       answered >= expected AS complete
FROM (SELECT DISTINCT * FROM batch_dispatches) d LEFT JOIN posted USING (bench_id, batch_id)
GROUP BY bench_id
"""

MINUTE_THROUGHPUT_SQL = """
SELECT bench_id, query_no, time_bucket(INTERVAL 1 MINUTE, received_at) AS minute_start, count(*) AS posts,
       count(DISTINCT batch_id) AS batches, count(DISTINCT batch_id) / 60 AS batches_per_second,
       count(*) FILTER (len(body.centroids) > 0) AS with_defects
FROM result_posts WHERE received_at IS NOT NULL GROUP BY ALL
"""

OVERDUE_BATCHES_SQL = """
SELECT DISTINCT bench_id, batch_id, print_id, tile_id, layer, sent_at + INTERVAL 60 SECOND AS due_at
FROM batch_dispatches d
WHERE NOT EXISTS (
    SELECT 1 FROM result_posts p
    WHERE p.bench_id = d.bench_id AND p.batch_id = d.batch_id AND query_no = 0
      AND received_at BETWEEN sent_at AND sent_at + INTERVAL 60 SECOND
)
"""
