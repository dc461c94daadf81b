"""Tests for batch job outputs and for stored tables under reruns, duplicate loads and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from layerwatch.operators.partitioning import split_by_range
from layerwatch.plans import (
    archive,
    archive_sql,
    channels,
    defects,
    messages,
    results,
    results_sql,
    runs,
)
from layerwatch.sinks.keyed_table import KeyedTable
from layerwatch.sinks.snapshots import VersionedOutput, publish, read_published
from layerwatch.sources.storage import get_shared_root
from layerwatch.sources.tables import read_table
from tests.support import naive, wire
from tests.support.comparing import (
    assert_matches_sql,
    assert_same_rows,
    select_fields,
    rows_of,
    read_stored_rows,
)


@pytest.fixture
def table(spark, made_up_dir):
    return lambda name: read_table(spark, made_up_dir, name)


def test_rerun_replaces_table_but_uncommitted_write_does_not(spark, tmp_path):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    publish(spark.range(3), path)
    spark.range(50).write.parquet(VersionedOutput(spark, path).next_folder())
    assert read_published(spark, path).count() == 3
    publish(spark.range(7), path)
    assert read_published(spark, path).count() == 7


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session({}))


def test_keyed_table_merge_writes_only_changed_rows(spark, tmp_path):
    schema = "key string, version int"
    keyed_table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"])
    assert keyed_table.read().count() == 0
    for batch in (
        [("a", 1), ("a", 2), ("b", 5)],
        [("a", 3), ("b", 4), ("c", 1)],
        [("a", 3), ("c", 1)],
    ):
        keyed_table.merge(spark.createDataFrame(batch, schema))
    assert sorted(keyed_table.changes().collect()) == [
        ("a", 2),
        ("a", 3),
        ("b", 5),
        ("c", 1),
    ]
    keyed_table.compact()
    assert (
        sorted(keyed_table.read().collect())
        == sorted(keyed_table.changes().collect())
        == [("a", 3), ("b", 5), ("c", 1)]
    )


def test_tile_store_merge_is_idempotent_and_order_independent(
    spark, table, made_up_dir, tmp_path
):
    store = archive.TileStore(spark, str(tmp_path))
    early_df, late_df = split_by_range(table("tile_batches"), "arrival_id")
    for batch_df in (late_df, early_df, late_df):
        store.merge(batch_df)
    current_df = store.current.read()
    columns = [
        "print_id",
        "tile_id",
        "layer",
        "arrival_id",
        "batch_id",
        "captured_at",
        "height",
        "width",
        "raster_sum",
    ]
    assert_matches_sql(
        current_df.select(*columns), archive_sql.LATEST_CAPTURES_SQL, made_up_dir
    )
    assert all(sum(row.raster) == row.raster_sum for row in current_df.collect())
    damaged_sql = f"SELECT arrival_id FROM ({archive_sql.TILE_VERDICTS_SQL}) WHERE first_arrival_id IS NULL"
    assert_matches_sql(
        store.damaged.changes().select("arrival_id"), damaged_sql, made_up_dir
    )


def test_result_store_merge_is_idempotent_and_order_independent(
    spark, table, made_up_dir, tmp_path
):
    store = results.ResultStore(spark, str(tmp_path))
    posts_df = table("result_posts")
    store.merge(split_by_range(posts_df, "post_id")[1])
    store.compact()
    for _ in range(2):
        store.merge(posts_df)
    assert_matches_sql(store.current(), results_sql.CURRENT_ANSWERS_SQL, made_up_dir)
    source_rows = read_stored_rows(made_up_dir, "result_posts")
    quarantined = rows_of(store.quarantine())
    assert all(post in source_rows for post in quarantined)
    assert len(quarantined) + store.current().agg(F.sum("versions")).first()[0] == len(
        source_rows
    )


def test_clean_partition_matches_reference_frames(spark, table, made_up_dir, tmp_path):
    tiles_df = table("tile_batches")
    archive.write_validated_tiles(tiles_df, str(tmp_path))
    output_df = read_published(spark, str(tmp_path))
    clean_df = output_df.filter(F.col("shelf") == "clean").select(*tiles_df.columns)
    assert_same_rows(
        rows_of(clean_df), naive.frames(made_up_dir).values(), "arrival_id"
    )
    assert output_df.agg(F.sum("copies")).first()[0] == tiles_df.count()


def test_shards_preserve_frames(spark, table, made_up_dir, tmp_path):
    shard_stats = archive.write_shards(
        table("tile_batches"), str(tmp_path), shards=30
    ).collect()
    shard_dirs = Path(VersionedOutput(spark, str(tmp_path)).current()).glob("slot=*")
    assert len(shard_stats) == 30
    assert {shard_dir.name for shard_dir in shard_dirs} == {
        f"slot={row.slot}" for row in shard_stats if row.frames
    }
    expected = [
        {**frame, "slot": frame["tile_id"] % 30}
        for frame in naive.frames(made_up_dir).values()
    ]
    assert_same_rows(
        rows_of(read_published(spark, str(tmp_path))), expected, "arrival_id"
    )


def test_dead_letters_preserve_raw_payload(table, made_up_dir, tmp_path):
    dead_letters_df = messages.write_dead_letters(
        table("raw_messages"), str(tmp_path)
    ).select("message_id", "payload")
    expected = [
        select_fields(message, *dead_letters_df.columns)
        for message in naive.messages(made_up_dir)
        if message["fault"]
    ]
    assert_same_rows(rows_of(dead_letters_df), expected, "message_id")


def test_baseline_payloads_decode_to_answers(table, tmp_path):
    for row in rows_of(
        defects.write_baseline_answers(table("raw_messages"), str(tmp_path))
    ):
        answer = select_fields(
            row, "batch_id", "print_id", "tile_id", "saturated", "centroids"
        )
        assert wire.unpack(row["payload"]) == {**answer, "query": 0}


def test_rejected_lines_are_stored_verbatim(spark, table, made_up_dir, tmp_path):
    classified_df = channels.sort_lines(table("channel_messages"), str(tmp_path))
    verdicts = dict(classified_df.select("line_id", "verdict").collect())
    source_rows = [
        {**row, "verdict": verdicts[row["line_id"]]}
        for row in read_stored_rows(made_up_dir, "channel_messages")
    ]
    expected = [
        row for row in source_rows if row["verdict"] in ("field_count", "bad_number")
    ]
    assert_same_rows(rows_of(read_published(spark, str(tmp_path))), expected, "line_id")


def test_each_run_appears_once_in_history_or_rejected_after_rerun(
    spark, table, tmp_path
):
    for _ in range(2):
        runs.write_run_history(
            table("bench_runs"), table("batch_dispatches"), str(tmp_path)
        )
    actual = [
        row
        for subdir in ("history", "rejected")
        for row in read_published(spark, f"{tmp_path}/{subdir}").collect()
    ]
    assert sorted(row.bench_id for row in actual) == sorted(
        row.bench_id for row in table("bench_runs").collect()
    )
