"""DuckDB reference queries for the jobs in :mod:`layerwatch.plans.runs`."""

RUN_REPORT_SQL = """
WITH questions AS (
    SELECT DISTINCT bench_id, batch_id, sent_at, unnest(coalesce(queries, [0])) AS query_no
    FROM batch_dispatches LEFT JOIN bench_runs USING (bench_id)
),
answers AS (
    SELECT q.bench_id, q.query_no, epoch_us(sent_at) AS sent, epoch_us(min(received_at)) AS answered,
           (answered - sent) / 1e6 AS latency
    FROM questions q LEFT JOIN result_posts p
      ON p.bench_id = q.bench_id AND p.batch_id = q.batch_id AND p.query_no = q.query_no AND received_at >= sent_at
    WHERE q.query_no IS NOT NULL GROUP BY q.bench_id, q.query_no, q.batch_id, sent_at
)
SELECT bench_id, query_no, count(*) AS batches, count(*) - count(latency) AS missing,
       1e6 * count(latency) / nullif(max(answered) - min(sent), 0) AS throughput,
       avg(latency) AS latency_mean, min(latency) AS latency_min, max(latency) AS latency_max,
       quantile_cont(latency, 0.99) AS latency_p99
FROM answers GROUP BY ALL
"""

RUN_HISTORY_SQL = """
SELECT bench_id, row_number() OVER (ORDER BY created_at, bench_id) AS position, coalesce(run_name, '') AS run_name,
       is_test, coalesce(queries, [0]) AS queries, max_batches, coalesce(burst_size, 1) AS burst_size,
       coalesce(interval_s, 2) AS interval_s,
       CASE WHEN ended_at IS NOT NULL THEN 'ended' WHEN started_at IS NOT NULL THEN 'running' ELSE 'created' END
       AS status,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s,
       (SELECT count(DISTINCT batch_id) FROM batch_dispatches d WHERE d.bench_id = r.bench_id) AS batches
FROM bench_runs r WHERE apitoken IS NOT NULL AND is_test IS NOT NULL
"""
