"""Compact digests of operator outputs, for comparing two runs or validating a run against its input."""

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.llm import chat
from layerwatch.llm.columns import words
from layerwatch.llm.periodic import with_periodic_runs

_CHAT_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_examples bigint"
)


def audit_chat_examples(
    conversations: DataFrame, part_turns: int = chat.TURNS_PER_PART
) -> DataFrame:
    """Round-trip conversations through the chat template to verify that no content was lost or injected.

    Returns one row per conversation with the count and digest of the turns in its last example, the length and digest
    of all text covered by a loss mask, and the total length and count of its examples.
    """
    examples = chat.build_prefix_examples(
        conversations, keep_unanswered=True, part_turns=part_turns
    )
    turns = F.when(
        F.col("example") == F.col("n_examples") - 1, chat.parse_turns(F.col("text"))
    )
    parsed = examples.withColumns(
        {"turns": turns, "trained": chat.extract_loss_text(), "chars": F.length("text")}
    )
    replies = F.collect_list(
        F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = (
        parsed.groupBy("conv_id", "part", "n_parts", "n_examples")
        .agg(
            F.flatten(F.collect_list("turns")).alias("turns"),
            F.array_join(F.sort_array(replies)["trained"], "").alias("trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .withColumns(
            {
                "n_turns": F.size("turns").cast("long"),
                "loss_chars": F.length("trained").cast("long"),
            }
        )
        .withColumn("turns", F.array_join(transcript, ""))
    )

    # Most conversations have a single part and are hashed without another shuffle. Multi-part conversations are
    # streamed through one task each and hashed incrementally.
    digests = {
        "turns_sha256": F.sha2("turns", 256),
        "loss_sha256": F.sha2("trained", 256),
    }
    multipart = (
        parts.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    multipart = multipart.mapInArrow(_digest_parts, _CHAT_AUDIT_SCHEMA)
    return (
        parts.filter("n_parts = 1")
        .withColumns(digests)
        .select(*multipart.columns)
        .union(multipart)
    )


def audit_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, most repetitive run, and digests of its runs and collapsed text."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        return F.when(
            best["length"] * run["period"] >= run["length"] * best["period"], best
        ).otherwise(run)

    lines = F.transform(
        "runs",
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    runs_df = with_periodic_runs(docs, keep=["doc_id"])
    return runs_df.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.array_join(words("collapsed_text"), " "), 256).alias(
            "collapsed_sha256"
        ),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for (conv_id, n_examples), parts in groupby(
        rows, itemgetter("conv_id", "n_examples")
    ):
        totals = Counter()
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            totals.update(
                {
                    name: part[name]
                    for name in ("n_turns", "loss_chars", "formatted_chars")
                }
            )
            turns_hash.update(part["turns"].encode())
            loss_hash.update(part["trained"].encode())
        audit = {
            "conv_id": conv_id,
            "n_turns": totals["n_turns"],
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": totals["loss_chars"],
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": totals["formatted_chars"],
            "n_examples": n_examples,
        }
        yield pa.RecordBatch.from_pylist([audit])
