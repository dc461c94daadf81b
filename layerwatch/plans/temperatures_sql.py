"""DuckDB reference query for the exact report in :mod:`layerwatch.plans.temperatures`."""

from layerwatch.plans.common_sql import FRAMES_SQL

TEMPERATURE_HISTOGRAM_SQL = f"""
WITH {FRAMES_SQL},
bins AS (
    SELECT print_id, (floor(temp / 1000) * 1000)::INT AS bin_start, count(*) AS pixels
    FROM frames JOIN pixels USING (arrival_id) GROUP BY ALL
)
SELECT *, sum(pixels) OVER (PARTITION BY print_id ORDER BY bin_start) / sum(pixels) OVER (PARTITION BY print_id)
          AS cumulative_share
FROM bins
"""
