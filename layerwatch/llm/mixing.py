"""Mix sources to target weights using hash thresholds, without sorting the documents. Uses built-in functions only.

Every document has a deterministic sampling hash (``draw``). A source upsampled to 1.4 times its size contributes every
document once, plus a second copy of those whose hash is below a threshold. The threshold comes from a histogram of
sizes over the leading bits of the hashes; only the bucket that contains the target is then refined by the next bits.

The hashes do not depend on the budget, so mixes for different budgets are nested: each is a subset of every larger one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.llm.columns import stash_columns, restore_columns
from layerwatch.operators.partitioning import broadcast_if_small
from layerwatch.operators.sequences import with_global_row_number
from layerwatch.sources.storage import materialise

# A sampling hash has LEVELS * BUCKET_BITS bits, enough to distinguish the documents of any source.
LEVELS, BUCKET_BITS = 4, 10


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mix.

    Attributes:
        weights: Assigned round-robin to the sources in code point order, nulls last.
        budgets: Sizes of the mixes, as multiples of the corpus size.
        max_epochs: Caps each source at this multiple of its size; the excess is redistributed to the others by weight.
        seed: Seed for the sampling hash.
    """

    weights: Sequence[float] = (5, 2, 1)
    budgets: Sequence[float] = (1.5,)
    max_epochs: float = 2
    seed: int = 0


def build_mix_plan(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    weights_df: DataFrame | None = None,
) -> DataFrame:
    """Compute how much to sample from each ``source``, using the ``doc_id`` and ``size`` of its documents.

    Returns one row per ``source`` and ``budget`` with ``source_size``, ``target``, and the full ``epochs`` and hash
    ``threshold`` that best approximate the target. ``weights_df``, a table of ``source`` and ``weight``, overrides the
    configured weights; sources missing from it get weight 0.

    A null source is its own group and a null size counts as 0. Rows with the same id, or a null id, share a hash.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    hashed_docs = docs.select(
        _null_safe_source_key().alias("key"),
        size.alias("size"),
        _sampling_hash(config.seed).alias("draw"),
    )
    sources = hashed_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    if weights_df is None:
        sources = _with_round_robin_weights(sources, config.weights)
    else:
        source_weights = weights_df.groupBy(_null_safe_source_key().alias("key")).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = sources.join(source_weights, "key", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    sources = materialise(sources)

    size_cap = F.col("source_size") * float(config.max_epochs)
    targets = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            _allocate_budget(sources, budget, size_cap).alias("target"),
        )
        for budget in dict.fromkeys(config.budgets)
    ]
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = sources.select(
        "key", "source_size", F.inline(F.array(*targets))
    ).withColumns(
        {
            "epochs": epochs,
            "missing": F.col("target") - epochs * F.col("source_size"),
            "bucket": F.lit(0).cast("long"),
        }
    )
    for level in reversed(range(LEVELS)):
        plan = materialise(
            _refine_boundary_buckets(plan, hashed_docs, level * BUCKET_BITS)
        )
    threshold = F.col("bucket") + (2 * F.col("missing") > F.col("bucket_size")).cast(
        "long"
    )
    return plan.select(
        "key.source",
        "budget",
        "source_size",
        "target",
        "epochs",
        threshold.alias("threshold"),
    )


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int = MixtureConfig.seed
) -> DataFrame:
    """Return one row per document and ``budget`` in the plan, with ``copies``, ``source_size`` and ``target``.

    Documents whose source is not in the plan are dropped.
    """
    hashed_docs = stash_columns(
        docs, key=_null_safe_source_key(), draw=_sampling_hash(seed)
    )
    joined = hashed_docs.join(
        broadcast_if_small(plan.withColumn("key", _null_safe_source_key())), "key"
    )
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
    return restore_columns(
        joined.withColumn("copies", copies),
        docs,
        ["budget", "source_size", "target", "copies"],
    )


def apply_mix_plan(
    docs: DataFrame, plan: DataFrame, budget: float, seed: int = MixtureConfig.seed
) -> DataFrame:
    """Build the mix for one budget of a plan by repeating each row of ``docs`` according to its copy count."""
    stashed = stash_columns(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    copy_counts = with_copy_counts(
        stashed, plan.filter(F.col("budget") == budget), seed
    )
    return restore_columns(
        copy_counts.select(
            "*", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ),
        docs,
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - LEVELS * BUCKET_BITS
    )


def _with_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    numbered = with_global_row_number(
        materialise(sources).withColumn("last", F.isnull("key.source")),
        ["last", "key"],
        "place",
    )
    weight = F.lit([float(weight) for weight in weights])[
        ((F.col("place") - 1) % len(weights)).cast("int")
    ]
    return numbered.select("key", "source_size", weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, size_cap: Column) -> Column:
    """Allocate the budget by weight, redistributing any excess over a source's cap until no source exceeds it."""
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * size_per_weight > size_cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return F.least(F.col("weight") * size_per_weight, size_cap)
        size_per_weight = remaining_budget / uncapped_weight
        prev_num_capped = num_capped


def _refine_boundary_buckets(
    plan: DataFrame, hashed_docs: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary ``bucket`` and select the sub-bucket in which the cumulative size reaches ``missing``."""
    keys = ["key", "budget"]
    bucket_docs = hashed_docs.join(
        broadcast_if_small(plan.select(*keys, "bucket", "missing")), "key"
    )
    bucket_docs = bucket_docs.filter(
        F.shiftright("draw", shift + BUCKET_BITS) == F.col("bucket")
    )
    histogram = bucket_docs.groupBy(
        *keys, "missing", F.shiftright("draw", shift).alias("finer")
    )
    histogram = histogram.agg(F.sum("size").alias("size"))

    preceding_size = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("finer")
    ) - F.col("size")
    candidates = histogram.withColumn("below", preceding_size).filter(
        F.col("below") < F.col("missing")
    )
    boundary = candidates.groupBy(*keys).agg(
        F.max(F.struct("finer", "below", "size")).alias("boundary")
    )
    refined_columns = {
        "bucket": F.coalesce("boundary.finer", F.lit(0)),
        "missing": F.col("missing") - F.coalesce("boundary.below", F.lit(0)),
        "bucket_size": F.coalesce("boundary.size", F.lit(0)),
    }
    return (
        plan.join(boundary, keys, "left").withColumns(refined_columns).drop("boundary")
    )
