"""DuckDB reference queries for the results of the jobs in :mod:`layerwatch.plans.archive`."""

from layerwatch.plans.common_sql import FRAMES_SQL, INTACT_SQL

TILE_VERDICTS_SQL = f"""
WITH {FRAMES_SQL},
arrivals AS (SELECT *, count(*)::INT AS copies FROM tile_batches GROUP BY ALL)
SELECT a.arrival_id, copies,
       CASE WHEN a.print_id IS NULL OR a.batch_id IS NULL OR a.tile_id IS NULL OR a.layer IS NULL THEN 'missing_id'
            WHEN coalesce(a.height, 0) < 1 OR coalesce(a.width, 0) < 1 THEN 'bad_size'
            WHEN i.arrival_id IS NULL THEN 'bad_raster'
            WHEN a.arrival_id = f.arrival_id THEN 'ok'
            WHEN a.height = f.height AND a.width = f.width AND a.raster = f.raster THEN 'resent'
            ELSE 'retaken' END AS status,
       f.arrival_id AS first_arrival_id
FROM arrivals a
LEFT JOIN intact i ON i.arrival_id = a.arrival_id
LEFT JOIN frames f ON f.print_id = i.print_id AND f.tile_id = i.tile_id AND f.layer = i.layer
"""

SATURATED_COUNTS_SQL = """
SELECT DISTINCT arrival_id, print_id, batch_id, tile_id, layer,
       coalesce(height > 0 AND width > 0 AND len(raster) = height::BIGINT * width
                AND list_count(raster) = len(raster), false) AS readable,
       if(readable, len(list_filter(raster, lambda v: v > 65000)), NULL)::INT AS saturated,
       if(readable, len(list_filter(raster, lambda v: v > 60000)), NULL)::INT AS saturated_60000,
       if(readable, len(list_filter(raster, lambda v: v < 5000)), NULL)::INT AS empty_pixels
FROM tile_batches
"""

MASKED_RASTERS_SQL = f"""
WITH {FRAMES_SQL}
SELECT print_id, tile_id, layer, batch_id, height, width, saturated AS saturated_count,
       len(list_filter(raster, lambda v: v BETWEEN 5000 AND 65000))::INT AS kept_pixels,
       list_transform(raster, lambda v: if(v BETWEEN 5000 AND 65000, v, 0)) AS raster
FROM frames
"""

TILE_PIXELS_SQL = f"""
WITH {FRAMES_SQL}
SELECT print_id, tile_id, layer, batch_id, x, y, temp FROM frames JOIN pixels USING (arrival_id)
"""

ASSEMBLED_RASTERS_SQL = """
WITH cells AS (
    SELECT print_id, tile_id, layer, x, y, max(temp) AS temp FROM pixel_readings WHERE temp IS NOT NULL GROUP BY ALL
),
boxes AS (
    SELECT print_id, tile_id, layer, min(x) AS x0, min(y) AS y0,
           max(x) - min(x) + 1 AS height, max(y) - min(y) + 1 AS width
    FROM cells GROUP BY ALL
),
grid AS (
    SELECT *, x0 + i // width AS x, y0 + i % width AS y FROM (SELECT *, unnest(range(height * width)) AS i FROM boxes)
)
SELECT print_id, tile_id, layer, x0, y0, height, width,
       (count(*) - count(temp))::INT AS absent, list(temp ORDER BY i) AS raster
FROM grid LEFT JOIN cells USING (print_id, tile_id, layer, x, y)
GROUP BY ALL
"""

PLATE_IMAGES_SQL = f"""
WITH {FRAMES_SQL},
placed AS (SELECT * EXCLUDE (raster) FROM frames JOIN tile_layout USING (tile_id)),
plates AS (
    SELECT print_id, layer, count(*)::INT AS tiles, min(grid_row) AS first_row, min(grid_col) AS first_col,
           max(height) AS h, max(width) AS w,
           (max(grid_row) - min(grid_row) + 1) * max(height) AS plate_height,
           (max(grid_col) - min(grid_col) + 1) * max(width) AS plate_width
    FROM placed GROUP BY print_id, layer
),
grid AS (
    SELECT *, first_row + i // plate_width // h AS grid_row, first_col + i % plate_width // w AS grid_col,
           i // plate_width % h AS x, i % plate_width % w AS y
    FROM (SELECT *, unnest(range(plate_height * plate_width)) AS i FROM plates)
)
SELECT print_id, layer, tiles, first_row, first_col, plate_height AS height, plate_width AS width,
       list(temp ORDER BY i) AS raster
FROM grid LEFT JOIN (placed JOIN pixels USING (arrival_id)) USING (print_id, layer, grid_row, grid_col, x, y)
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

LATEST_CAPTURES_SQL = f"""
WITH {INTACT_SQL}
SELECT print_id, tile_id, layer, arrival_id, batch_id, captured_at, height, width,
       list_sum(raster)::BIGINT AS raster_sum
FROM intact
QUALIFY row_number() OVER (PARTITION BY print_id, tile_id, layer ORDER BY captured_at DESC, arrival_id DESC) = 1
"""

SHARD_LOADS_SQL = f"""
WITH {FRAMES_SQL}
SELECT slot::INT AS slot, count(layer) AS frames,
       count(DISTINCT (print_id, tile_id)) FILTER (layer IS NOT NULL) AS tile_histories,
       coalesce(sum(height * width), 0)::BIGINT AS pixels
FROM range(8) slots(slot) LEFT JOIN frames ON (tile_id % 8 + 8) % 8 = slot
GROUP BY slot
"""
