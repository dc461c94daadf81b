"""Mine hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are quantised, so scores are exact integers and results are deterministic. Spark performs the first level of
sort-tile-recursive packing: it sorts the rows by label and first coordinate into equal-sized slabs, so large labels
and duplicate vectors do not cause skew. Each task bulk-loads one slab into an R-tree (``rtree.py``) and searches it
for one block of anchors. The result is exact. Bounding-box pruning depends on the data: it skips most of the work if
the vectors are clustered, and almost none if they are spread uniformly over many dimensions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.functions.numbers import floor_div
from layerwatch.llm import rtree
from layerwatch.llm.batches import expand_counts
from layerwatch.operators.sequences import first_per_key, with_global_row_number
from layerwatch.sources.storage import materialise

SLAB_VECTORS, BLOCK_ANCHORS = 16_384, 4096

_LONG_MAX = 2**63 - 1
_HIT_COLUMNS = ("anchor_id", "search_id", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Score thresholds and sample counts for hard negative mining.

    Attributes:
        positives: Number of top-scoring rows with the same label to select per anchor.
        negatives: Maximum number of negatives per positive.
        min_percent: Negatives below this percentage of the positive's score are excluded as too easy.
        max_percent: Negatives above this percentage are excluded as likely mislabelled positives.
        scale: Quantisation factor; a component ``x`` becomes ``floor(scale * x)``.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                "counts and scale must be positive, and 0 <= min_percent <= max_percent <= 100"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    slab_vectors: int = SLAB_VECTORS,
) -> DataFrame:
    """Mine training triplets for each anchor ``vec_id`` from rows of ``vec_id``, ``embedding`` and integer ``label``.

    Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. A score is the inner product with the anchor. Higher scores rank first and ties go to the
    smaller id. If there are fewer candidates than requested, all are returned.

    Rows with a null id, label or vector are dropped, as are vectors with a null or non-finite component or a squared
    norm that would overflow 64 bits. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id,
    keeping the one with the smallest label and vector.
    """
    quantised = materialise(
        first_per_key(
            _quantise_vectors(vectors, config.scale), ["vec_id"], "label", "point"
        )
    )
    sort_keys = quantised.select("label", F.get("point", 0).alias("first"), "vec_id")
    positions = with_global_row_number(sort_keys, sort_keys.columns, "position")
    slab_id = floor_div(F.col("position") - 1, slab_vectors).alias("slab")
    slabs = materialise(
        quantised.join(
            positions.select("vec_id", slab_id).hint("shuffle_hash"), "vec_id"
        )
    )
    label_slabs = materialise(slabs.select("label", "slab").distinct())
    anchor_vectors = quantised.join(
        anchors.select("vec_id"), "vec_id", "semi"
    ).withColumnRenamed("vec_id", "anchor_id")

    unbounded_search = F.array(
        _build_search_struct(F.col("anchor_id"), F.lit(-_LONG_MAX), F.lit(_LONG_MAX))
    )
    positive_queries = materialise(
        anchor_vectors.withColumn("searches", unbounded_search)
    ).join(label_slabs, "label")
    positives = _search_top_k(
        slabs, positive_queries, config.positives, same_label=True
    )
    positives = materialise(
        positives.selectExpr(
            "anchor_id", "vec_id AS search_id", "score AS positive_score"
        )
    )

    score = F.col("positive_score")
    range_search = _build_search_struct(
        F.col("search_id"),
        -_floor_percent(-score, config.min_percent),
        _floor_percent(score, config.max_percent),
    )
    anchor_searches = positives.groupBy("anchor_id").agg(
        F.collect_list(range_search).alias("searches")
    )
    all_slab_ids = F.explode(
        F.sequence(F.lit(0), F.lit(label_slabs.agg(F.max("slab")).first()[0] or 0))
    )
    negative_queries = materialise(
        anchor_vectors.join(anchor_searches, "anchor_id")
    ).withColumn("slab", all_slab_ids)
    negatives = _search_top_k(
        slabs, negative_queries, config.negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "search_id"]).select(
        "anchor_id",
        F.col("search_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    point = F.when(
        squared_norm_bound < _LONG_MAX, F.transform(scaled, lambda x: F.floor(x))
    )
    return vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), point.alias("point")
    ).dropna()


def _build_search_struct(name: Column, min_score: Column, max_score: Column) -> Column:
    return F.struct(
        name.alias("search_id"), min_score.alias("floor"), max_score.alias("ceiling")
    )


def _floor_percent(score: Column, percent: int) -> Column:
    """Return ``floor(score * percent / 100)`` using exact arithmetic."""
    product = score.cast("decimal(30,0)") * percent
    return F.call_function("div", product - F.pmod(product, F.lit(100)), F.lit(100))


def _search_top_k(
    slabs: DataFrame, queries: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Run each query's ``searches`` against its ``slab`` and return the ranked top ``k`` rows per search."""
    # Salt the queries and replicate heavily queried slabs to keep each block of anchors small.
    block_counts = materialise(
        queries.groupBy("slab").agg(
            F.ceil(F.count("*") / BLOCK_ANCHORS).alias("blocks")
        )
    )
    # Both sides of a cogroup must have the same key types for their groups to match.
    group_keys = {
        "visited": F.col("slab").cast("long"),
        "block": F.pmod(F.xxhash64("anchor_id"), "blocks"),
    }
    salted_queries = (
        queries.join(block_counts, "slab")
        .withColumns(group_keys)
        .select(*group_keys, "anchor_id", "label", "point", "searches")
    )
    replicated_slabs = slabs.join(block_counts, "slab").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )

    def search_group(block: pa.Table, slab: pa.Table) -> pa.Table:
        return _search_slab(block, slab, k, same_label)

    cogrouped = (
        salted_queries.toDF(*salted_queries.columns)
        .groupBy(*group_keys)
        .cogroup(replicated_slabs.groupBy("slab", "block"))
    )
    hits = cogrouped.applyInArrow(
        search_group, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "search_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_slab(block: pa.Table, slab: pa.Table, k: int, same_label: bool) -> pa.Table:
    if not len(block):
        return pa.schema(dict.fromkeys(_HIT_COLUMNS, pa.int64())).empty_table()
    points = _to_padded_matrix(
        pa.chunked_array(
            slab["point"].chunks + block["point"].cast(slab["point"].type).chunks
        )
    )
    root = rtree.bulk_load(
        rtree.LabelledVectors(
            slab["vec_id"].to_numpy(), slab["label"].to_numpy(), points[: len(slab)]
        )
    )

    search_lists = block["searches"].combine_chunks()
    anchor_idx = search_lists.value_parent_indices().to_numpy()
    search_ids, min_scores, max_scores = (
        field.to_numpy() for field in search_lists.flatten().flatten()
    )
    anchor_ids, labels = (
        block[name].to_numpy()[anchor_idx] for name in ("anchor_id", "label")
    )
    searches = rtree.SearchBatch(
        anchor_ids, labels, points[len(slab) + anchor_idx], min_scores, max_scores
    )
    hits = rtree.best_first_search(root, searches, k, same_label)
    return pa.table(
        [anchor_ids[hits.search], search_ids[hits.search], hits.ids, hits.scores],
        list(_HIT_COLUMNS),
    )


def _to_padded_matrix(points: pa.ChunkedArray) -> np.ndarray:
    """Stack variable-length vectors as the rows of a zero-padded matrix with at least one column."""
    vectors = points.combine_chunks()
    row_idx, col_idx = expand_counts(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), col_idx.max(initial=0) + 1), np.int64)
    matrix[row_idx, col_idx] = vectors.flatten().to_numpy()
    return matrix
