"""DuckDB reference SQL for :func:`layerwatch.streaming.serving.result_serving_job`, with response content decoded."""

from layerwatch.plans.results_sql import CURRENT_ANSWERS_SQL

DECODED_RESPONSES_SQL = f"""
SELECT request_id, bench_id, query_no, batch_id, if(post_id IS NULL, 404, 200) AS status, post_id,
       CASE WHEN post_id IS NOT NULL
            THEN struct_pack(batch_id, query := query_no, print_id, tile_id, saturated, centroids) END AS content
FROM result_requests LEFT JOIN ({CURRENT_ANSWERS_SQL}) USING (bench_id, query_no, batch_id)
"""
