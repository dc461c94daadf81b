"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.defects`."""

from layerwatch.plans.common_sql import OUTLIERS_SQL, labels_sql

_CLUSTERED_SQL = f"""{OUTLIERS_SQL},
points AS (SELECT arrival_id AS g, row_number() OVER (ORDER BY arrival_id, x, y) AS point_no, x, y FROM outliers),
{labels_sql()}"""

DEFECT_REPORT_SQL = f"""
WITH RECURSIVE {_CLUSTERED_SQL}
SELECT print_id, tile_id, layer, batch_id, layers, saturated,
       coalesce(ranked[:5], []) AS top_points, coalesce(centroids, []) AS centroids
FROM windows
LEFT JOIN (
    SELECT arrival_id, list(struct_pack(x, y, deviation) ORDER BY deviation DESC, x, y) AS ranked
    FROM outliers GROUP BY arrival_id
) USING (arrival_id)
LEFT JOIN (
    SELECT g AS arrival_id, list(struct_pack(x, y, "count" := size) ORDER BY cluster_no) AS centroids
    FROM clusters GROUP BY g
) USING (arrival_id)
"""

LAYER_SUMMARY_SQL = f"""
WITH {OUTLIERS_SQL},
totals AS (
    SELECT print_id, layer, count(*) AS tiles, sum(saturated)::BIGINT AS saturated, count(topped) AS windows,
           coalesce(sum(found), 0)::BIGINT AS outliers,
           first(tile_id ORDER BY found DESC, tile_id) FILTER (found > 0) AS worst_tile_id
    FROM frames
    LEFT JOIN (SELECT arrival_id, 1 AS topped FROM windows) USING (arrival_id)
    LEFT JOIN (SELECT arrival_id, count(*) AS found FROM outliers GROUP BY arrival_id) USING (arrival_id)
    GROUP BY print_id, layer
)
SELECT print_id, layer, tiles, saturated,
       saturated - lag(saturated) OVER (PARTITION BY print_id ORDER BY layer) AS saturated_change,
       windows, outliers, worst_tile_id
FROM totals
"""

PRINT_SUMMARY_SQL = f"""
WITH RECURSIVE {_CLUSTERED_SQL}
SELECT print_id, count(*) AS frames, count(topped) AS windows, coalesce(sum(found), 0)::BIGINT AS outliers,
       coalesce(sum(defects), 0)::BIGINT AS clusters, max(largest) AS largest_cluster,
       min(layer) FILTER (defects > 0) AS first_defect_layer
FROM frames
LEFT JOIN (SELECT arrival_id, 1 AS topped FROM windows) USING (arrival_id)
LEFT JOIN (SELECT arrival_id, count(*) AS found FROM outliers GROUP BY arrival_id) USING (arrival_id)
LEFT JOIN (
    SELECT g AS arrival_id, count(*) AS defects, max(size) AS largest FROM clusters GROUP BY g
) USING (arrival_id)
GROUP BY print_id
"""
