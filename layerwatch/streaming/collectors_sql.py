"""DuckDB reference SQL for the output of :mod:`layerwatch.streaming.collectors` after the full log is processed."""

from layerwatch.plans.common_sql import LINES_SQL

_RELEASED_SQL = f"""{LINES_SQL},
turns AS (
    SELECT bench_id, channel, seq_id, max(min(line_id)) OVER run AS released_by
    FROM results WHERE seq_id >= first_seq_id GROUP BY bench_id, channel, seq_id, first_seq_id
    WINDOW run AS (PARTITION BY bench_id, channel ORDER BY seq_id)
    QUALIFY row_number() OVER run = seq_id - first_seq_id + 1
),
released AS (
    SELECT * FROM results JOIN turns USING (bench_id, channel, seq_id) WHERE line_id <= released_by
    QUALIFY row_number() OVER (
        PARTITION BY bench_id, channel, seq_id ORDER BY if(channel = 'saturated-pixels', line_id, -line_id)) = 1
)"""

_IDS = "bench_id, seq_id, f[2] AS print_id, f[3]::BIGINT AS tile_id"
_RANKS = ", ".join(
    f"f[{2 * n + 2}] AS p_{n}, f[{2 * n + 3}]::DOUBLE AS dp_{n}" for n in range(1, 6)
)

RELEASED_SATURATION_SQL = f"""
WITH {_RELEASED_SQL}
SELECT {_IDS}, f[4]::BIGINT AS saturated, released_by FROM released WHERE channel = 'saturated-pixels'
"""

RELEASED_RANKS_SQL = f"""
WITH {_RELEASED_SQL}
SELECT {_IDS}, {_RANKS}, released_by FROM released WHERE channel = 'saturated-rank'
"""

RELEASED_CENTROIDS_SQL = f"""
WITH {_RELEASED_SQL}
SELECT {_IDS}, f[4]::BIGINT AS saturated, array_to_string(f[5:], ',') AS centroids, released_by
FROM released WHERE channel = 'centroids'
"""

APPEND_LOG_SQL = f"""
WITH {_RELEASED_SQL},
firsts AS (
    SELECT bench_id, channel, seq_id, min(line_id) AS first_line_id, arg_min(received_at, line_id) AS first_at
    FROM results GROUP BY ALL),
appends AS (
    SELECT released_by AS line_id, bench_id, channel, min(seq_id) AS first_seq_id, max(seq_id) AS last_seq_id,
           min(first_at) AS waiting_since
    FROM turns JOIN firsts USING (bench_id, channel, seq_id) GROUP BY ALL)
SELECT line_id, a.bench_id, a.channel, first_seq_id, last_seq_id,
       (SELECT count(*) FROM firsts f WHERE f.bench_id = a.bench_id AND f.channel = a.channel
          AND f.seq_id > a.last_seq_id AND f.first_line_id < a.line_id) AS held,
       greatest(epoch_us(received_at) - epoch_us(waiting_since), 0) / 1e6 AS longest_wait_s
FROM appends a JOIN channel_messages USING (line_id)
"""
