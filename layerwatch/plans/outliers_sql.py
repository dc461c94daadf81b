"""DuckDB reference queries for the jobs in :mod:`layerwatch.plans.outliers`."""

from layerwatch.plans.common_sql import (
    OUTLIERS_SQL,
    PADDED_OUTLIERS_SQL,
    WINDOWS_SQL,
    deviations_sql,
)

OUTLIER_POINTS_SQL = f"""
WITH {OUTLIERS_SQL}
SELECT print_id, tile_id, layer, batch_id, x, y, deviation FROM windows JOIN outliers USING (arrival_id)
"""

PADDED_OUTLIER_POINTS_SQL = f"""
WITH {WINDOWS_SQL}, {PADDED_OUTLIERS_SQL}
SELECT print_id, tile_id, layer, batch_id, x, y, deviation FROM windows JOIN padded USING (arrival_id)
"""

OUTLIER_LISTS_SQL = f"""
WITH {OUTLIERS_SQL}
SELECT print_id, tile_id, layer, batch_id, layers, saturated AS saturated_count, coalesce(points, []) AS points
FROM windows LEFT JOIN (
    SELECT arrival_id, list(struct_pack(x, y, deviation) ORDER BY x, y) AS points FROM outliers GROUP BY arrival_id
) USING (arrival_id)
"""

DEVIATION_MAPS_SQL = f"""
WITH {OUTLIERS_SQL}
SELECT print_id, tile_id, layer, height, width, max(deviation) AS max_deviation,
       list(deviation ORDER BY x, y) AS deviations
FROM windows JOIN deviations USING (arrival_id) GROUP BY ALL
"""

SEAMLESS_OUTLIERS_SQL = f"""
WITH {WINDOWS_SQL},
placed AS (SELECT * FROM windows LEFT JOIN tile_layout USING (tile_id)),
around AS (
    SELECT w.arrival_id, n.arrival_id AS neighbour, height, width,
           coalesce(n.grid_row - w.grid_row, 0) * height AS down, coalesce(n.grid_col - w.grid_col, 0) * width AS aside
    FROM placed w JOIN placed n USING (print_id, layers, height, width)
    WHERE n.tile_id = w.tile_id OR (abs(n.grid_row - w.grid_row) <= 1 AND abs(n.grid_col - w.grid_col) <= 1)
),
extended AS (
    SELECT a.arrival_id, depth, c.x + down AS x, c.y + aside AS y, temp
    FROM around a JOIN cells c ON c.arrival_id = a.neighbour
    WHERE c.x + down BETWEEN -2 AND height + 1 AND c.y + aside BETWEEN -2 AND width + 1
),
{deviations_sql(cells="extended")}
SELECT print_id, tile_id, layer, x, y, deviation FROM windows JOIN deviations USING (arrival_id)
WHERE deviation > 6000 AND x BETWEEN 0 AND height - 1 AND y BETWEEN 0 AND width - 1
"""

NEIGHBOUR_MEANS_SQL = """
WITH cells AS (
    SELECT print_id, tile_id, layer, x, y, if(max(temp) BETWEEN 5000 AND 65000, max(temp), 0) AS v,
           dense_rank() OVER (PARTITION BY print_id, tile_id ORDER BY layer) AS n
    FROM pixel_readings WHERE temp IS NOT NULL GROUP BY print_id, tile_id, layer, x, y
),
reached AS (
    SELECT print_id, tile_id, n + depth AS n, x + dx AS x, y + dy AS y, v, depth + abs(dx) + abs(dy) AS d
    FROM cells, range(3) l(depth), range(-2, 3) a(dx), range(-2, 3) b(dy)
)
SELECT print_id, tile_id, layer, c.x, c.y,
       count(*) FILTER (d <= 2)::INT AS near_cells, avg(r.v) FILTER (d <= 2) AS near_mean,
       count(*) FILTER (d IN (3, 4))::INT AS outer_cells, avg(r.v) FILTER (d IN (3, 4)) AS outer_mean,
       abs(near_mean - outer_mean) AS deviation
FROM cells c JOIN reached r USING (print_id, tile_id, n, x, y)
WHERE n >= 3 GROUP BY print_id, tile_id, layer, c.x, c.y
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {WINDOWS_SQL}, {deviations_sql("strict", 60000)}, {deviations_sql("standard", 65000)}
SELECT print_id, saturation_limit, threshold, count(DISTINCT arrival_id) AS windows,
       count(DISTINCT arrival_id) FILTER (deviation > threshold) AS flagged_windows,
       count(*) FILTER (deviation > threshold) AS outliers
FROM (SELECT *, 60000 AS saturation_limit FROM strict UNION ALL SELECT *, 65000 FROM standard)
JOIN windows USING (arrival_id), unnest([4000, 6000, 9000, 12000, 18000]) levels(threshold)
GROUP BY ALL
"""

RULE_AGREEMENT_SQL = f"""
WITH {OUTLIERS_SQL}, {PADDED_OUTLIERS_SQL},
flags AS (
    SELECT arrival_id, m.deviation IS NOT NULL AS by_mask, p.deviation IS NOT NULL AS by_padding
    FROM outliers m FULL JOIN padded p USING (arrival_id, x, y)
)
SELECT print_id, count(*) FILTER (by_mask AND by_padding) AS both_rules,
       count(*) FILTER (NOT by_padding) AS masked_only, count(*) FILTER (NOT by_mask) AS padded_only
FROM windows LEFT JOIN flags USING (arrival_id) GROUP BY print_id
"""
