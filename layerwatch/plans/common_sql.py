"""Common table expressions shared by the ``*_sql`` modules.

Those modules define each result in plain, unoptimised DuckDB SQL over the input tables. They are the reference
implementations that the Spark jobs are tested against.
"""

INTACT_SQL = """
intact AS (
    SELECT DISTINCT * FROM tile_batches
    WHERE print_id IS NOT NULL AND batch_id IS NOT NULL AND tile_id IS NOT NULL AND layer IS NOT NULL
      AND height > 0 AND width > 0 AND len(raster) = height::BIGINT * width AND list_count(raster) = len(raster)
)"""

FRAMES_SQL = f"""{INTACT_SQL},
frames AS (
    SELECT *, len(list_filter(raster, lambda v: v > 65000))::INT AS saturated FROM intact
    QUALIFY row_number() OVER (PARTITION BY print_id, tile_id, layer ORDER BY arrival_id) = 1
),
pixels AS (
    SELECT arrival_id, (i // width)::INT AS x, (i % width)::INT AS y, temp
    FROM (SELECT arrival_id, width, unnest(raster) AS temp, unnest(range(len(raster))) AS i FROM frames)
)"""

WINDOWS_SQL = f"""{FRAMES_SQL},
stacks AS (
    SELECT * EXCLUDE (raster),
           list(layer) OVER w AS layers, list(batch_id) OVER w AS batch_ids, list(arrival_id) OVER w AS members,
           min(height) OVER w = max(height) OVER w AND min(width) OVER w = max(width) OVER w AS same_size
    FROM frames
    WINDOW w AS (PARTITION BY print_id, tile_id ORDER BY layer ROWS 2 PRECEDING)
),
windows AS (SELECT * FROM stacks WHERE len(layers) = 3 AND same_size),
cells AS (
    SELECT m.arrival_id, depth, x, y, temp
    FROM (SELECT arrival_id, unnest(members) AS member, unnest([2, 1, 0]) AS depth FROM windows) m
    JOIN pixels ON pixels.arrival_id = m.member
)"""


def deviations_sql(
    cte_name: str = "deviations",
    saturation_threshold: int = 65000,
    cells: str = "cells",
) -> str:
    """Build a CTE that computes the masked deviation of every pixel in each window's top layer."""
    return f"""
{cte_name} AS (
    SELECT arrival_id, x, y, abs(near * outer_n - far * near_n) / nullif(near_n * outer_n, 0) AS deviation
    FROM (
        SELECT arrival_id, (x + dx)::INT AS x, (y + dy)::INT AS y,
               sum(v) FILTER (d <= 2)::BIGINT AS near, count(*) FILTER (d <= 2) AS near_n,
               sum(v) FILTER (d > 2)::BIGINT AS far, count(*) FILTER (d > 2) AS outer_n
        FROM (
            SELECT *, if(temp BETWEEN 5000 AND {saturation_threshold}, temp, 0) AS v, depth + abs(dx) + abs(dy) AS d
            FROM {cells}, range(-2, 3) a(dx), range(-2, 3) b(dy)
        )
        WHERE d <= 4 GROUP BY 1, 2, 3 HAVING min(d) = 0
    )
)"""


OUTLIERS_SQL = f"""{WINDOWS_SQL}, {deviations_sql()},
outliers AS (SELECT * FROM deviations WHERE deviation > 6000)"""

PADDED_OUTLIERS_SQL = """
padded AS (
    SELECT arrival_id, (x + dx)::INT AS x, (y + dy)::INT AS y,
           abs(sum(if(d <= 2, 60 * temp::BIGINT, -19 * temp::BIGINT)))::BIGINT / (19 * 60) AS deviation
    FROM cells JOIN (
        SELECT *, depth + abs(dx) + abs(dy) AS d FROM range(3) l(depth), range(-4, 5) a(dx), range(-4, 5) b(dy)
    ) USING (depth)
    WHERE d <= 4 GROUP BY 1, 2, 3
    HAVING max(temp) FILTER (d = 0) BETWEEN 5001 AND 64999 AND deviation > 6000
)"""


def labels_sql(radius: str = "20", min_points: str = "5") -> str:
    """Build CTEs that run DBSCAN on each group ``g`` of ``points(g, point_no, x, y)``. Requires ``WITH RECURSIVE``."""
    return f"""
pairs AS (
    SELECT a.g, a.point_no AS a, b.point_no AS b FROM points a JOIN points b USING (g)
    WHERE (a.x::DOUBLE - b.x) ** 2 + (a.y::DOUBLE - b.y) ** 2 <= ({radius}) ** 2
),
cores AS (SELECT g, a FROM pairs GROUP BY g, a HAVING count(*) >= {min_points}),
to_core AS (SELECT pairs.* FROM pairs JOIN cores ON cores.g = pairs.g AND cores.a = pairs.b),
links AS (SELECT * FROM to_core SEMI JOIN cores USING (g, a)),
reach(g, a, root) AS (
    SELECT g, a, a FROM links GROUP BY g, a HAVING min(b) = a
    UNION SELECT g, b, root FROM reach JOIN links USING (g, a)
),
founders AS (
    SELECT t.g, t.a AS point_no, min(r.root) AS root, bool_or(t.a = t.b) AS is_core
    FROM to_core t JOIN (SELECT g, a, min(root) AS root FROM reach GROUP BY g, a) r ON r.g = t.g AND r.a = t.b
    GROUP BY 1, 2
),
labelled AS (
    SELECT points.*, is_core,
           if(root IS NULL, NULL, dense_rank() OVER (PARTITION BY g ORDER BY root NULLS LAST) - 1)::INT AS cluster_no
    FROM points LEFT JOIN founders USING (g, point_no)
),
clusters AS (
    SELECT g, cluster_no, avg(x) AS x, avg(y) AS y, count(*)::INT AS size
    FROM labelled WHERE cluster_no IS NOT NULL GROUP BY g, cluster_no
)"""


LISTED_SQL = """
lists AS (
    SELECT *, list_max(layers) AS layer,
           coalesce(len(list_filter(points, lambda p:
               p.x IS NULL OR p.y IS NULL OR NOT coalesce(isfinite(p.deviation), false))) = 0, false) AS sound
    FROM point_lists
),
listed AS (
    SELECT list_id, print_id, tile_id, layer, sound, point_no::INT AS point_no, p.x, p.y, p.deviation
    FROM (SELECT * EXCLUDE (points), unnest(points) AS p, unnest(range(len(points))) AS point_no FROM lists)
    WHERE p.x IS NOT NULL AND p.y IS NOT NULL
)"""

ANSWERS_SQL = """
dispatches AS (SELECT DISTINCT * FROM batch_dispatches),
answers AS (
    SELECT d.*, min(received_at) AS answered_at, epoch_us(min(received_at)) - epoch_us(sent_at) AS latency_us
    FROM dispatches d LEFT JOIN result_posts p
      ON p.bench_id = d.bench_id AND p.batch_id = d.batch_id AND query_no = 0 AND received_at >= sent_at
    GROUP BY d.bench_id, d.batch_id, print_id, tile_id, layer, sent_at
)"""

VALID_POSTS_SQL = """
valid_posts AS (
    SELECT * FROM result_posts
    WHERE body.print_id IS NOT NULL AND body.tile_id IS NOT NULL AND body.saturated IS NOT NULL
      AND len(list_filter(body.centroids, lambda c: c.x IS NULL OR c.y IS NULL OR c.count IS NULL)) = 0
)"""

LINES_SQL = r"""
split AS (
    SELECT *, string_split(line, ',') AS f,
           list_transform(f, lambda s: regexp_full_match(s, ' *[+-]?[0-9]{1,18} *')) AS whole,
           list_transform(f, lambda s:
               regexp_full_match(s, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')) AS number
    FROM channel_messages
),
judged AS (
    SELECT *, CASE
        WHEN msg_type <> 'message' THEN 'control'
        WHEN channel NOT IN ('saturated-pixels', 'saturated-rank', 'centroids') THEN 'other_channel'
        WHEN line IS NULL OR NOT CASE channel
            WHEN 'saturated-pixels' THEN len(f) = 4 WHEN 'saturated-rank' THEN len(f) = 13 ELSE len(f) >= 5 END
            THEN 'field_count'
        WHEN whole[1] AND whole[3] AND if(channel = 'saturated-rank',
            number[5] AND number[7] AND number[9] AND number[11] AND number[13], whole[4]) THEN 'ok'
        ELSE 'bad_number' END AS verdict
    FROM split
),
results AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS seq_id, if(channel = 'saturated-pixels', 0, 32) AS first_seq_id
    FROM judged WHERE verdict = 'ok'
)"""
