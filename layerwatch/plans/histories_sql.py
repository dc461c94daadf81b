"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.histories`."""

from layerwatch.plans.common_sql import FRAMES_SQL, WINDOWS_SQL

LAYER_WINDOWS_SQL = f"""
WITH {WINDOWS_SQL}
SELECT print_id, tile_id, layer, batch_id, layers, batch_ids,
       CASE WHEN len(layers) < 3 THEN 'warm_up' WHEN same_size THEN 'full' ELSE 'size_mismatch' END AS status,
       layer::BIGINT - layers[1] <> len(layers) - 1 AS has_gap
FROM stacks
"""

LAYER_GAPS_SQL = f"""
WITH {FRAMES_SQL},
absent AS (
    SELECT * FROM (SELECT DISTINCT print_id, tile_id FROM frames)
    JOIN (SELECT print_id, unnest(generate_series(min(layer), max(layer))) AS layer FROM frames GROUP BY print_id)
        USING (print_id)
    ANTI JOIN frames USING (print_id, tile_id, layer)
),
stretches AS (
    SELECT *, layer - row_number() OVER (PARTITION BY print_id, tile_id ORDER BY layer) AS stretch
    FROM absent LEFT JOIN (SELECT DISTINCT print_id, tile_id, layer, 1 AS damaged FROM tile_batches)
        USING (print_id, tile_id, layer)
)
SELECT print_id, tile_id, min(layer)::INT AS first_layer, max(layer)::INT AS last_layer,
       count(*) AS missing_layers, count(damaged) AS damaged_layers
FROM stretches GROUP BY print_id, tile_id, stretch
"""

LATE_TILES_SQL = f"""
WITH {FRAMES_SQL}
SELECT print_id, tile_id, f.layer, f.arrival_id, count(*) AS overtaken_by,
       max(o.layer::BIGINT - f.layer) AS layers_behind,
       max(epoch_us(o.captured_at) - epoch_us(f.captured_at)) AS lag_us
FROM frames f JOIN frames o USING (print_id, tile_id)
WHERE o.layer > f.layer AND o.arrival_id < f.arrival_id
GROUP BY ALL
"""

SATURATION_STREAKS_SQL = f"""
WITH {FRAMES_SQL},
numbered AS (
    SELECT print_id, tile_id, layer, arrival_id, count(*) OVER (PARTITION BY print_id, tile_id) AS history,
           row_number() OVER (PARTITION BY print_id, tile_id ORDER BY layer) AS n
    FROM frames
),
hot AS (
    SELECT *, n - row_number() OVER (PARTITION BY print_id, tile_id, x, y ORDER BY layer) AS streak
    FROM numbered JOIN pixels USING (arrival_id) WHERE temp > 65000
)
SELECT print_id, tile_id, x, y, min(layer) AS first_layer, max(layer) AS last_layer, count(*)::INT AS frames,
       count(*) = history AS whole_history
FROM hot GROUP BY print_id, tile_id, x, y, streak, history HAVING count(*) >= 3
"""
