"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.rankings`."""

from layerwatch.plans.common_sql import LISTED_SQL

_RANK_COLUMNS = ", ".join(
    f"if(sound, coalesce(ranked[{rank}].{field}, -1), -2) AS {name}"
    for rank in range(1, 6)
    for field, name in (
        ("x", f"p{rank}_x"),
        ("y", f"p{rank}_y"),
        ("deviation", f"dp{rank}"),
    )
)

RANK_ROWS_SQL = f"""
WITH {LISTED_SQL}
SELECT list_id, batch_id AS seq_id, print_id, tile_id, {_RANK_COLUMNS}
FROM lists LEFT JOIN (
    SELECT list_id, list(struct_pack(x, y, deviation) ORDER BY deviation DESC, point_no) AS ranked
    FROM listed GROUP BY list_id
) USING (list_id)
"""

WORST_POINTS_SQL = f"""
WITH {LISTED_SQL}
SELECT print_id,
       row_number() OVER (PARTITION BY print_id ORDER BY max(deviation) DESC, layer, tile_id, x, y)::INT AS place_rank,
       layer, tile_id, x, y, max(deviation) AS deviation
FROM listed WHERE layer IS NOT NULL AND isfinite(deviation)
GROUP BY print_id, layer, tile_id, x, y
QUALIFY place_rank <= 100
"""
