"""DuckDB SQL for the expected output of :mod:`layerwatch.streaming.layers` after the full archive is processed."""

from layerwatch.plans.common_sql import FRAMES_SQL

ARRIVAL_WINDOWS_SQL = """
WITH arrivals AS (
    SELECT DISTINCT arrival_id, print_id, batch_id, tile_id, layer, unnest(['print_tile', 'tile']) AS key_mode
    FROM tile_batches
    WHERE print_id IS NOT NULL AND batch_id IS NOT NULL AND tile_id IS NOT NULL AND layer IS NOT NULL
),
windows AS (
    SELECT key_mode, arrival_id, tile_id, list_sort(list(struct_pack(layer, arrival_id, print_id, batch_id)) OVER (
        PARTITION BY key_mode, tile_id, if(key_mode = 'tile', '', print_id) ORDER BY arrival_id ROWS 2 PRECEDING
    )) AS members
    FROM arrivals
)
SELECT key_mode, arrival_id, members[3].print_id AS print_id, members[3].batch_id AS batch_id, tile_id,
       list_transform(members, lambda m: m.layer) AS layers,
       list_transform(members, lambda m: m.arrival_id) AS arrival_ids
FROM windows WHERE len(members) = 3
"""

LAYER_COMPLETION_SQL = f"""
WITH {FRAMES_SQL}
SELECT print_id, layer, count(*)::INT AS tiles, sum(saturated)::BIGINT AS saturated,
       min(captured_at) AS first_captured_at, max(captured_at) AS last_captured_at,
       list(arrival_id ORDER BY arrival_id)[16] AS completed_by
FROM frames GROUP BY print_id, layer
"""

SATURATION_ALERTS_SQL = f"""
WITH {FRAMES_SQL},
accepted AS (
    SELECT * EXCLUDE (raster) FROM frames
    QUALIFY layer = max(layer) OVER (PARTITION BY print_id, tile_id ORDER BY arrival_id)
)
SELECT print_id, tile_id, layer, arrival_id, saturated,
       lag(layer, 2) OVER w AS from_layer, lag(saturated, 2) OVER w AS from_saturated
FROM accepted WINDOW w AS (PARTITION BY print_id, tile_id ORDER BY arrival_id)
QUALIFY from_saturated < lag(saturated) OVER w AND lag(saturated) OVER w < saturated
"""
