"""DuckDB reference SQL for the :mod:`layerwatch.streaming.repair` table after the whole archive has been processed."""

from layerwatch.plans.common_sql import OUTLIERS_SQL

WINDOW_OUTLIER_COUNTS_SQL = f"""
WITH {OUTLIERS_SQL}
SELECT print_id, tile_id, layer, layers, count(deviation)::INT AS outliers, max(deviation) AS max_deviation
FROM windows LEFT JOIN outliers USING (arrival_id) GROUP BY ALL
"""
