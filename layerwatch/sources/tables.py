"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame, SparkSession

CENTROIDS_TYPE = "array<struct<x:double,y:double,count:int>>"

SCHEMAS = {
    "raw_messages": "message_id bigint, sent_at timestamp, payload binary",
    "tile_batches": (
        "arrival_id bigint, print_id string, batch_id bigint, tile_id bigint, layer int, "
        "height int, width int, raster array<int>, captured_at timestamp"
    ),
    "pixel_readings": "print_id string, batch_id bigint, tile_id bigint, layer int, x int, y int, temp int",
    "point_lists": (
        "list_id bigint, print_id string, batch_id bigint, tile_id bigint, layers array<int>, "
        "saturated_count int, points array<struct<x:int,y:int,deviation:float>>"
    ),
    "tile_inspections": (
        "inspection_id bigint, print_id string, tile_id bigint, layer int, porous boolean, inspected_at timestamp"
    ),
    "tile_layout": "tile_id bigint, grid_row int, grid_col int",
    "bench_runs": (
        "bench_id string, apitoken string, run_name string, is_test boolean, queries array<int>, max_batches int, "
        "engine string, parallelism int, burst_size int, interval_s int, "
        "created_at timestamp, started_at timestamp, ended_at timestamp"
    ),
    "channel_messages": (
        "line_id bigint, bench_id string, received_at timestamp, msg_type string, channel string, line string"
    ),
    "batch_dispatches": (
        "bench_id string, batch_id bigint, print_id string, tile_id bigint, layer int, sent_at timestamp"
    ),
    "result_posts": (
        "post_id bigint, bench_id string, query_no int, batch_id bigint, received_at timestamp, "
        f"body struct<print_id:string,tile_id:bigint,saturated:int,centroids:{CENTROIDS_TYPE}>"
    ),
    "result_requests": "request_id bigint, bench_id string, query_no int, batch_id bigint, requested_at timestamp",
    "report_files": "file_path string, report_text string",
}

# The non-null column that defines the arrival order of each log table.
ARRIVAL_ORDER_COLUMNS = {
    "raw_messages": "message_id",
    "tile_batches": "arrival_id",
    "channel_messages": "line_id",
    "batch_dispatches": "sent_at",
    "result_posts": "post_id",
    "result_requests": "request_id",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table (a Parquet file or directory) under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_as(spark, table_path(data_dir, name), name)


def read_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the declared schema of the named table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)
