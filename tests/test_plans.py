"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from layerwatch.operators.frames import pack_tiles
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.operators.windows import build_archive_windows
from layerwatch.plans import archive, clusters, histories, outliers, rankings
from layerwatch.session import session_defaults
from layerwatch.sources.tables import SCHEMAS, read_table


def collect_executed_plan_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    final_plan = execution.executedPlan().toString().partition("== Initial Plan ==")[0]
    return [re.sub(r"^[ :+*()\d-]*", "", line) for line in final_plan.splitlines()]


def count(nodes, prefix):
    return sum(node.startswith(prefix) for node in nodes)


def make_single_tile_archive(spark, num_rows, layer):
    """Build an archive of one-pixel images that all belong to the same print and tile."""
    exprs = [
        "id",
        "'tower'",
        "id",
        "0",
        layer,
        "1",
        "1",
        "array(30000)",
        "timestamp_seconds(0)",
    ]
    dtypes = spark.createDataFrame([], SCHEMAS["tile_batches"]).dtypes
    casts = (
        f"CAST({expr} AS {dtype}) AS {name}"
        for expr, (name, dtype) in zip(exprs, dtypes)
    )
    return spark.range(num_rows, numPartitions=2).selectExpr(*casts)


def test_multi_block_windows_scan_archive_once(spark, made_up_dir):
    nodes = collect_executed_plan_nodes(outliers.outlier_points(spark, made_up_dir))
    assert count(nodes, "FileScan") == 1 and count(nodes, "ReusedExchange") > 0
    assert count(nodes, "BatchEvalPython") == 0


def test_short_prints_use_single_shuffle(spark, stored_tables):
    assert (
        count(
            collect_executed_plan_nodes(
                outliers.outlier_points(spark, stored_tables("sf0.001"))
            ),
            "Exchange",
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [histories.layer_windows, archive.saturated_counts, clusters.saturated_regions],
)
def test_unused_raster_column_is_pruned_before_shuffle(spark, made_up_dir, job, capsys):
    job(spark, made_up_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not any("raster" in columns for columns in shuffle_inputs)


def test_top_n_applies_partial_limit_before_shuffle(spark, made_up_dir):
    nodes = collect_executed_plan_nodes(
        rankings.worst_points_per_print(spark, made_up_dir)
    )
    assert any(
        node.startswith("WindowGroupLimit") and node.endswith("Partial")
        for node in nodes
    )


def test_pixel_rows_are_never_broadcast(spark, made_up_dir):
    assert (
        count(
            collect_executed_plan_nodes(
                outliers.sparse_neighbour_means(spark, made_up_dir)
            ),
            "Broadcast",
        )
        == 0
    )


def test_tile_with_many_layers_is_distributed_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        windows_df = build_archive_windows(
            make_single_tile_archive(spark, 30_000, layer="id")
        )
        partition_sizes = [
            row["count"]
            for row in windows_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sum(partition_sizes) == 30_000 - 2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        F.greatest("id", F.lit(199_000)).alias("key"), F.rand(1)
    )
    size_configs = [
        "autoBroadcastJoinThreshold",
        "adaptive.advisoryPartitionSizeInBytes",
    ]
    size_configs += ["adaptive.skewJoin.skewedPartitionThresholdInBytes"]
    with session_defaults(
        spark, {f"spark.sql.{name}": "1000" for name in size_configs}
    ):
        nodes = collect_executed_plan_nodes(
            skewed_df.join(
                prepare_for_skewed_join(skewed_df.groupBy("key").count()), "key"
            )
        )
    assert count(nodes, "SortMergeJoin(skew=true)") == 1


def test_read_table_does_not_modify_session_conf(spark, made_up_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, made_up_dir, "tile_batches")
    assert session.conf.getAll == conf_before


def test_resent_tiles_are_deduplicated_before_shuffle(spark):
    assert pack_tiles(make_single_tile_archive(spark, 30_000, layer="7")).count() <= 4
