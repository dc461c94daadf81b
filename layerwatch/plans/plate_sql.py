"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.plate`."""

from layerwatch.plans.common_sql import LISTED_SQL, labels_sql

_SITES_SQL = f"""{LISTED_SQL},
sites AS (
    SELECT DISTINCT print_id, layer, tile_id, 500 * grid_row + x AS x, 500 * grid_col + y AS y
    FROM listed JOIN tile_layout USING (tile_id) WHERE layer IS NOT NULL
),
points AS (
    SELECT *, struct_pack(print_id, layer) AS g, row_number() OVER (ORDER BY print_id, layer, x, y) AS point_no
    FROM sites
)"""

PLATE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_SITES_SQL}, {labels_sql()}
SELECT print_id, layer, cluster_no, avg(x) AS x, avg(y) AS y, count(*)::INT AS points,
       count(DISTINCT tile_id)::INT AS tiles
FROM labelled WHERE cluster_no IS NOT NULL GROUP BY print_id, layer, cluster_no
"""

DEFECT_VOLUMES_SQL = f"""
WITH RECURSIVE {_SITES_SQL},
links AS (
    SELECT a.point_no AS a, b.point_no AS b
    FROM (SELECT *, unnest([layer - 1, layer, layer + 1]) AS reached FROM points) a
    JOIN points b ON a.print_id = b.print_id AND a.reached = b.layer
    WHERE (a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2 <= 400
),
reach(a, root) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT b, root FROM reach JOIN links USING (a)
)
SELECT print_id, min(layer) AS first_layer, arg_min(x, point_no) AS first_x, arg_min(y, point_no) AS first_y,
       max(layer) AS last_layer, count(*) AS points, avg(x) AS x, avg(y) AS y
FROM points JOIN (SELECT a AS point_no, min(root) AS root FROM reach GROUP BY a) USING (point_no)
GROUP BY print_id, root HAVING count(*) >= 5
"""

DEFECT_TRACKS_SQL = f"""
WITH RECURSIVE {_SITES_SQL}, {labels_sql()},
defects AS (
    SELECT print_id, layer, cluster_no, sum(x) AS sx, sum(y) AS sy, count(*)::HUGEINT AS n
    FROM labelled WHERE cluster_no IS NOT NULL GROUP BY print_id, layer, cluster_no
),
candidates AS (
    SELECT c.print_id, c.layer, c.cluster_no, p.cluster_no AS parent_no, c.sx * p.n - p.sx * c.n AS dx,
           c.sy * p.n - p.sy * c.n AS dy, dx * dx + dy * dy AS numerator, p.n * p.n AS denominator
    FROM defects c JOIN defects p ON p.print_id = c.print_id AND p.layer = c.layer - 1
    WHERE numerator <= 400 * denominator * c.n * c.n
),
parents AS (
    SELECT * FROM candidates c WHERE NOT EXISTS (
        SELECT 1 FROM candidates o
        WHERE o.print_id = c.print_id AND o.layer = c.layer AND o.cluster_no = c.cluster_no
          AND (o.numerator * c.denominator, o.parent_no) < (c.numerator * o.denominator, c.parent_no)
    )
),
origins AS (
    SELECT print_id, layer, cluster_no, NULL::INT AS parent_no, layer AS origin_layer, cluster_no AS origin_no
    FROM defects ANTI JOIN parents USING (print_id, layer, cluster_no)
    UNION ALL
    SELECT p.print_id, p.layer, p.cluster_no, p.parent_no, origin_layer, origin_no
    FROM parents p JOIN origins o ON o.print_id = p.print_id AND o.layer = p.layer - 1 AND o.cluster_no = p.parent_no
)
SELECT print_id, layer, cluster_no, sx / n AS x, sy / n AS y, n::INT AS points, parent_no, origin_layer, origin_no
FROM defects JOIN origins USING (print_id, layer, cluster_no)
"""

PLATE_HEATMAP_SQL = f"""
WITH {_SITES_SQL}
SELECT floor(x / 20)::INT AS cell_x, floor(y / 20)::INT AS cell_y, count(*) AS points,
       count(DISTINCT (print_id, layer)) AS layers, count(DISTINCT print_id) AS prints
FROM sites GROUP BY ALL
"""

DEFECT_FOOTPRINT_SQL = f"""
WITH {LISTED_SQL}
SELECT print_id, count(*) AS points, count(DISTINCT (tile_id, x, y)) AS footprint FROM listed GROUP BY print_id
"""

FREQUENT_PIXELS_SQL = f"""
WITH {LISTED_SQL}
SELECT tile_id, x, y, count(*) AS hits, (SELECT count(*) FROM listed) AS total_points
FROM listed GROUP BY tile_id, x, y HAVING count(*) * 20000 >= (SELECT count(*) FROM listed)
"""
