"""DuckDB reference SQL for the final output of the channel join in :mod:`layerwatch.streaming.subscribers`."""

from layerwatch.plans.common_sql import LINES_SQL

MATCHED_ANSWERS_SQL = f"""
WITH {LINES_SQL},
earliest AS (
    SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY bench_id, channel, seq_id ORDER BY line_id) = 1
)
SELECT bench_id, seq_id, s.f[2] AS print_id, s.f[4]::BIGINT AS saturated,
       epoch_us(r.received_at) - epoch_us(s.received_at) AS rank_lag_us,
       epoch_us(c.received_at) - epoch_us(s.received_at) AS centroid_lag_us
FROM earliest s JOIN earliest r USING (bench_id, seq_id) JOIN earliest c USING (bench_id, seq_id)
WHERE s.channel = 'saturated-pixels' AND r.channel = 'saturated-rank' AND c.channel = 'centroids'
"""
