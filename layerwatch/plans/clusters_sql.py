"""DuckDB reference queries for the reports in :mod:`layerwatch.plans.clusters`."""

from layerwatch.plans.common_sql import FRAMES_SQL, LISTED_SQL, labels_sql

_LABELLED_SQL = f"{LISTED_SQL}, points AS (SELECT list_id AS g, * FROM listed WHERE sound), {labels_sql()}"

POINT_DENSITY_SQL = f"""
WITH RECURSIVE {_LABELLED_SQL}
SELECT list_id, point_no, x, y, count(*)::INT AS neighbours, count(*) >= 5 AS is_core
FROM points JOIN pairs ON pairs.g = points.g AND pairs.a = point_no GROUP BY ALL
"""

CLUSTER_LABELS_SQL = f"""
WITH RECURSIVE {_LABELLED_SQL}
SELECT list_id, point_no, x, y, CASE is_core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END AS role,
       cluster_no
FROM labelled
"""

CLUSTER_CENTROIDS_SQL = f"""
WITH RECURSIVE {_LABELLED_SQL}
SELECT list_id, cluster_no, avg(x) AS x, avg(y) AS y, count(*)::INT AS points, max(deviation) AS peak_deviation,
       row_number() OVER (PARTITION BY list_id ORDER BY count(*) DESC, cluster_no)::INT AS size_rank
FROM labelled WHERE cluster_no IS NOT NULL GROUP BY list_id, cluster_no
"""

PARAMETER_SWEEP_SQL = f"""
WITH RECURSIVE {LISTED_SQL},
trials AS (
    SELECT print_id, list_id, radius, min_points, struct_pack(list_id, radius, min_points) AS g
    FROM lists, unnest([5, 10, 20, 30]) r(radius), unnest([3, 5, 10]) m(min_points) WHERE sound
),
points AS (SELECT g, point_no, x, y FROM trials JOIN listed USING (list_id)),
{labels_sql("g.radius", "g.min_points")}
SELECT print_id, radius, min_points, count(DISTINCT (list_id, cluster_no)) FILTER (is_core) AS clusters,
       count(*) FILTER (is_core) AS core_points, count(*) FILTER (NOT is_core) AS border_points,
       count(point_no) FILTER (is_core IS NULL) AS noise_points
FROM trials LEFT JOIN labelled USING (g) GROUP BY ALL
"""

CORE_RADIUS_PROFILE_SQL = f"""
WITH {LISTED_SQL},
radii AS (
    SELECT a.print_id, sqrt(min((a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2, 4)[4]) AS radius
    FROM listed a JOIN listed b USING (list_id) WHERE a.sound AND a.point_no <> b.point_no
    GROUP BY a.print_id, list_id, a.point_no HAVING count(*) >= 4
)
SELECT print_id, count(*) AS points, quantile_cont(radius, 0.5) AS median_radius,
       quantile_cont(radius, 0.9) AS p90_radius, count(*) FILTER (radius <= 20) AS within_20
FROM radii GROUP BY print_id
"""

SATURATED_REGIONS_SQL = f"""
WITH RECURSIVE {FRAMES_SQL},
points AS (
    SELECT arrival_id AS g, row_number() OVER (ORDER BY arrival_id, x, y) AS point_no, x, y
    FROM pixels WHERE temp > 65000
),
{labels_sql("1.5", "1")}
SELECT print_id, tile_id, layer, arg_min(x, point_no) AS first_x, arg_min(y, point_no) AS first_y,
       count(*)::INT AS pixels, avg(l.x) AS x, avg(l.y) AS y,
       bool_or(l.x IN (0, height - 1) OR l.y IN (0, width - 1)) AS touches_edge
FROM labelled l JOIN frames ON arrival_id = g GROUP BY print_id, tile_id, layer, cluster_no
"""
