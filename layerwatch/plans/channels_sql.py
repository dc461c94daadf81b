"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.channels`."""

from layerwatch.plans.common_sql import LINES_SQL

LINE_VERDICTS_SQL = f"""
WITH {LINES_SQL}
SELECT line_id, j.bench_id, j.channel, j.verdict, seq_id FROM judged j LEFT JOIN results USING (line_id)
"""

SATURATION_ROWS_SQL = f"""
WITH {LINES_SQL}
SELECT line_id, bench_id, seq_id, f[2] AS print_id, f[3]::BIGINT AS tile_id, f[4]::BIGINT AS saturated
FROM results WHERE channel = 'saturated-pixels'
"""

RANKED_POINTS_SQL = rf"""
WITH {LINES_SQL},
pairs AS (
    SELECT *, f[2 * n + 2] AS point FROM results, range(1, 6) ranks(n)
    WHERE channel = 'saturated-rank' AND regexp_full_match(point, '\([0-9]{{1,9}};[0-9]{{1,9}}\)')
)
SELECT line_id, n::INT AS point_rank, bench_id, seq_id, f[2] AS print_id, f[3]::BIGINT AS tile_id,
       split_part(point[2:-2], ';', 1)::INT AS x, split_part(point[2:-2], ';', 2)::INT AS y,
       f[2 * n + 3]::DOUBLE AS deviation
FROM pairs
"""

DUPLICATE_RESULTS_SQL = f"""
WITH {LINES_SQL}
SELECT bench_id, channel, seq_id, count(*) AS copies, count(DISTINCT line) AS variants,
       min(line_id) AS first_line_id, arg_min(line, line_id) AS first_line,
       max(line_id) AS last_line_id, arg_max(line, line_id) AS last_line
FROM results GROUP BY ALL HAVING count(*) >= 2
"""

RELEASE_BACKLOG_SQL = f"""
WITH {LINES_SQL},
gaps AS (
    SELECT bench_id, channel, min(seq_id) AS next_seq_id
    FROM (SELECT bench_id, channel, unnest([first_seq_id, greatest(seq_id + 1, first_seq_id)]) AS seq_id FROM results)
    ANTI JOIN results USING (bench_id, channel, seq_id) GROUP BY ALL
)
SELECT bench_id, channel, next_seq_id, next_seq_id - first_seq_id AS released,
       count(DISTINCT seq_id) FILTER (seq_id > next_seq_id) AS held,
       min(received_at) FILTER (seq_id > next_seq_id) AS oldest_held_at,
       count(DISTINCT seq_id) FILTER (seq_id < first_seq_id) AS below_start
FROM results JOIN gaps USING (bench_id, channel) GROUP BY ALL
"""
