"""DuckDB reference queries for the jobs in :mod:`layerwatch.plans.results`."""

from layerwatch.plans.common_sql import VALID_POSTS_SQL

CURRENT_ANSWERS_SQL = f"""
WITH {VALID_POSTS_SQL}
SELECT bench_id, query_no, batch_id, post_id, received_at, body.*,
       count(*) OVER (PARTITION BY bench_id, query_no, batch_id) AS versions
FROM valid_posts
QUALIFY row_number() OVER (PARTITION BY bench_id, query_no, batch_id ORDER BY post_id DESC) = 1
"""

RESULT_LOOKUP_SQL = f"""
WITH {VALID_POSTS_SQL}
SELECT request_id, bench_id, query_no, batch_id, post_id, body.*
FROM result_requests JOIN valid_posts USING (bench_id, query_no, batch_id)
WHERE received_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, post_id DESC) = 1
"""

RESULT_CONSISTENCY_SQL = f"""
WITH {VALID_POSTS_SQL},
latest AS (
    SELECT batch_id, body.* FROM valid_posts WHERE query_no = 0
    QUALIFY row_number() OVER (PARTITION BY bench_id, batch_id ORDER BY post_id DESC) = 1
)
SELECT print_id, batch_id, count(*) AS runs, min(saturated) AS min_saturated, max(saturated) AS max_saturated,
       count(DISTINCT list_sort(centroids)) AS centroid_variants,
       centroid_variants = 1 AND min_saturated = max_saturated AS consistent
FROM latest GROUP BY print_id, batch_id HAVING count(*) >= 2
"""
