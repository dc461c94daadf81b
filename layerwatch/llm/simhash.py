"""SimHash near-duplicate detection, using the anchors of a covering code as join keys for candidate pairs.

Identical fingerprints are deduplicated before comparison, so a group of exact copies costs as much as one document.
Near duplicates of one template can still skew an anchor's bucket. Such hot anchors use an exact meet-in-the-middle
join: two fingerprints are within the distance if and only if flipping a few bits on each side makes them equal.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend
from layerwatch.llm.columns import (
    DOCUMENT_KEY,
    stash_columns,
    document_key_columns,
    restore_columns,
    utf8_bytes,
)
from layerwatch.llm.covering import CoveringAnchors
from layerwatch.operators.graphs import find_connected_components
from layerwatch.operators.partitioning import (
    broadcast_if_small,
    prepare_for_skewed_join,
)
from layerwatch.sources.storage import materialise

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 2, 42

# Anchor buckets with more fingerprints than this are split; up to this size, comparing is cheaper than shuffling.
MAX_ANCHOR_BUCKET_SIZE = 4096

# A document key is only three numbers, so this many keys are small enough to broadcast.
_MAX_BROADCAST_KEYS = 250_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed integer. A bit is set if more than half of the shingle hashes set it.

    Only ASCII letters are lower-cased. A text shorter than a shingle is one shingle, and one without words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def with_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the :func:`fingerprint` of ``text``, retaining all columns or those in ``keep``. Null text maps to 0."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return extend(
        docs, [utf8_bytes("text")], compute_fingerprints, "fingerprint bigint", keep
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_ANCHOR_BUCKET_SIZE,
) -> DataFrame:
    """Return unique ``node``, ``other`` pairs of the distinct ``fingerprint`` values within the Hamming distance."""
    anchors = CoveringAnchors(max_distance)

    def assign_home_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            yield pa.record_batch({"anchor": anchors.home(values), "node": values})

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            row_indices, anchor = anchors.around(values)
            home_anchor = anchors.home(values)[row_indices]
            # A pair would match at the home anchors of both fingerprints, so only probe the higher one.
            probe_batch = pa.record_batch(
                {
                    "anchor": anchor,
                    "other": values[row_indices],
                    "at_home": anchor == home_anchor,
                }
            )
            yield probe_batch.filter(anchor >= home_anchor)

    # Spark cannot tell that each fingerprint fans out into dozens of probes. Prevent it from sizing their partitions
    # by bytes or broadcasting them.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    values = fingerprints.select("fingerprint").repartition(num_partitions)
    bucketed = materialise(
        values.mapInArrow(assign_home_anchors, "anchor bigint, node bigint")
    )
    probes = values.mapInArrow(
        generate_probes, "anchor bigint, other bigint, at_home boolean"
    ).hint("merge")
    hot_anchors = materialise(
        bucketed.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .drop("count")
    )
    hot_anchors = prepare_for_skewed_join(hot_anchors)

    # Replace each hot bucket with one placeholder row (null node) that only records which fingerprints probed it.
    targets = bucketed.join(hot_anchors, "anchor", "anti").unionByName(
        hot_anchors, allowMissingColumns=True
    )
    is_near = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= max_distance
    is_canonical = ~F.col("at_home") | (F.col("node") > F.col("other"))
    matches = materialise(
        probes.join(targets, "anchor")
        .filter(F.isnull("node") | is_near & is_canonical)
        .select("node", "other")
    )

    hot_probes = (
        matches.filter(F.isnull("node"))
        .select("other")
        .distinct()
        .mapInArrow(assign_home_anchors, "anchor bigint, node bigint")
    )
    hot_probes = _explode_bit_flips(
        hot_probes.toDF("home", "other").repartition(num_partitions),
        "other",
        max_distance // 2,
    )
    hot_nodes = _explode_bit_flips(
        bucketed.join(hot_anchors, "anchor", "semi").repartition(num_partitions),
        "node",
        (max_distance + 1) // 2,
    )
    at_higher_anchor = F.array("anchor", "node") > F.array("home", "other")
    return matches.dropna().union(
        hot_nodes.join(hot_probes, "flipped")
        .filter(at_higher_anchor)
        .select("node", "other")
        .distinct()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Null texts and texts without words have fingerprint 0 and match like any other. Duplicate rows are preserved. Rows
    with a null id also match but cannot label a component, so one with only such rows has a null ``component_id``.
    """
    fingerprints = _with_component_roots(
        with_fingerprints(docs, shingle_words, keep=["doc_id"]), max_distance
    )
    component_ids = fingerprints.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return fingerprints.join(prepare_for_skewed_join(component_ids), "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the lowest id is kept, with nulls ordered last. Ties are broken by the hash of the text.
    """
    keyed = stash_columns(docs, [], **document_key_columns(), text=F.col("text"))
    fingerprints = _with_component_roots(
        with_fingerprints(keyed, shingle_words, keep=DOCUMENT_KEY), max_distance
    )
    representatives = fingerprints.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY)).alias("first")
    )
    is_representative = (F.struct(*DOCUMENT_KEY) == F.col("first")).alias("stays")
    key_counts = (
        fingerprints.join(prepare_for_skewed_join(representatives), "root")
        .groupBy(*DOCUMENT_KEY, is_representative)
        .count()
    )
    duplicate_keys = materialise(key_counts.filter("NOT stays OR count > 1"))

    # Most rows are kept as is. If the other keys are few enough to broadcast, only exact duplicates' text is shuffled.
    keyed_docs = stash_columns(docs, **document_key_columns())
    repeated_keys = duplicate_keys.filter("stays")
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(DOCUMENT_KEY), _MAX_BROADCAST_KEYS),
        DOCUMENT_KEY,
        "anti",
    )
    if not repeated_keys.isEmpty():
        exact_duplicates = keyed_docs.join(
            broadcast_if_small(repeated_keys, _MAX_BROADCAST_KEYS), DOCUMENT_KEY, "semi"
        )
        deduplicated = deduplicated.union(exact_duplicates.dropDuplicates(DOCUMENT_KEY))
    return restore_columns(deduplicated, docs)


def _explode_bit_flips(
    df: DataFrame, fingerprint_col: str, max_flips: int
) -> DataFrame:
    """Explode each row into all variants of its fingerprint with up to ``max_flips`` bits flipped, as ``flipped``."""
    mask_values = [
        sum(1 << bit for bit in bits)
        for count in range(max_flips + 1)
        for bits in combinations(range(64), count)
    ]
    masks = F.expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(mask_values, np.uint64).view(np.int64))})"
    )
    masked = df.withColumn("mask", F.explode(masks))
    return (
        masked.withColumn("flipped", F.col("mask").bitwiseXOR(F.col(fingerprint_col)))
        .drop("mask")
        .hint("merge")
    )


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = materialise(fingerprints)
    roots = find_connected_components(
        find_near_duplicate_pairs(
            fingerprints.select("fingerprint").distinct(), max_distance
        )
    )
    labelled = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("root", F.coalesce("root", "fingerprint"))
