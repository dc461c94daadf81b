"""DuckDB reference SQL for the file summary returned by :func:`layerwatch.streaming.rolling.rolling_csv_job`."""

ROLLED_FILES_SQL = """
WITH RECURSIVE timed AS (
    SELECT channel, line_id, strlen(line) + 1 AS size, max(received_at) OVER so_far AS clock,
           sum(strlen(line) + 1) OVER so_far AS total
    FROM channel_messages
    WHERE msg_type = 'message' AND channel IN ('saturated-pixels', 'saturated-rank', 'centroids') AND line IS NOT NULL
    WINDOW so_far AS (PARTITION BY channel ORDER BY line_id)),
paused AS MATERIALIZED (
    SELECT *, clock >= lag(clock) OVER (PARTITION BY channel ORDER BY line_id) + INTERVAL 5 MINUTE AS idle FROM timed),
starts AS (
    SELECT channel, 0::BIGINT AS file_no, line_id, clock, total - size AS before, '' AS reason
    FROM paused WHERE idle IS NULL
    UNION ALL
    SELECT s.channel, file_no + 1, min(p.line_id), min(p.clock), min(total - size),
           arg_min(CASE WHEN idle THEN 'idle' WHEN p.clock >= s.clock + INTERVAL 15 MINUTE THEN 'age' ELSE 'size' END,
                   p.line_id)
    FROM starts s JOIN paused p ON p.channel = s.channel AND p.line_id > s.line_id
    WHERE idle OR p.clock >= s.clock + INTERVAL 15 MINUTE OR total - before > 536870912
    GROUP BY s.channel, file_no),
files AS (SELECT *, lead(reason, 1, 'end') OVER (PARTITION BY channel ORDER BY file_no) AS closed_by FROM starts)
SELECT f.channel, file_no, f.line_id AS first_line_id, max(t.line_id) AS last_line_id, f.clock AS opened_at,
       count(*) AS lines, sum(size)::BIGINT AS bytes, closed_by
FROM timed t ASOF JOIN files f ON t.channel = f.channel AND t.line_id >= f.line_id GROUP BY ALL
"""
