"""DuckDB reference queries for the exact reports in :mod:`layerwatch.plans.latencies`."""

from layerwatch.plans.common_sql import ANSWERS_SQL

BATCH_LATENCIES_SQL = f"""
WITH {ANSWERS_SQL}
SELECT bench_id, batch_id, tile_id, layer, latency_us,
       if(latency_us = 0, '0s', concat(
           nullif(latency_us // 3600000000, 0) || 'h', nullif(latency_us // 60000000 % 60, 0) || 'm',
           nullif(latency_us // 1000000 % 60, 0) || 's', nullif(latency_us // 1000 % 1000, 0) || 'ms',
           nullif(latency_us % 1000, 0) || 'µs')) AS latency_text
FROM answers WHERE answered_at IS NOT NULL
"""

MISSING_BATCHES_SQL = f"""
WITH {ANSWERS_SQL}
SELECT bench_id, batch_id, print_id, tile_id, layer, sent_at,
       if(row_number() OVER (PARTITION BY bench_id, print_id, tile_id ORDER BY batch_id) <= 2, 'warm_up', 'lost')
       AS reason
FROM answers QUALIFY answered_at IS NULL
"""

PEAK_IN_FLIGHT_SQL = f"""
WITH {ANSWERS_SQL},
instants AS (SELECT DISTINCT bench_id, unnest([sent_at, coalesce(answered_at, sent_at)]) AS t FROM answers),
levels AS (
    SELECT i.bench_id, t, count(batch_id) AS waiting,
           lead(epoch_us(t)) OVER (PARTITION BY i.bench_id ORDER BY t) - epoch_us(t) AS lasts_us
    FROM instants i LEFT JOIN answers a ON a.bench_id = i.bench_id AND sent_at <= t AND t < answered_at
    GROUP BY i.bench_id, t
)
SELECT bench_id, max(waiting) AS peak, first(t ORDER BY waiting DESC, t) FILTER (waiting > 0) AS peak_at,
       coalesce(sum(lasts_us) FILTER (waiting > 0), 0)::BIGINT AS busy_us
FROM levels GROUP BY bench_id
"""

PACING_COMPARISON_SQL = f"""
WITH {ANSWERS_SQL},
rated AS (
    SELECT *, row_number() OVER run = 1 AS stands_for_run,
           1e6 * count(answered_at) OVER run
           / nullif(epoch_us(max(answered_at) OVER run) - epoch_us(min(sent_at) OVER run), 0) AS rate
    FROM answers WINDOW run AS (PARTITION BY bench_id)
)
SELECT coalesce(engine, 'unknown') AS engine, coalesce(parallelism, 0) AS parallelism,
       coalesce(burst_size, 1) AS burst_size, coalesce(interval_s, 2) AS interval_s,
       count(DISTINCT bench_id) AS runs, count(*) AS batches, count(answered_at) AS answered,
       avg(latency_us / 1e6) AS latency_mean, quantile_cont(latency_us / 1e6, 0.99) AS latency_p99,
       avg(rate) FILTER (stands_for_run) AS mean_throughput
FROM rated LEFT JOIN bench_runs USING (bench_id) GROUP BY 1, 2, 3, 4
"""
