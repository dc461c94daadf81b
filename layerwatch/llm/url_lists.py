"""Check captured URLs against block and allow lists as of their fetch time, using only built-in functions.

A list is a log of timestamped entries. Each entry starts a validity interval that ends at the next entry for the same
rule, and an as-of join finds the intervals that contain a capture's fetch time.

The join assigns each interval to time bins just long enough to fit it, so it spans at most two. A list's intervals
for a rule never overlap, so each bin contains only a few of them. A capture probes one bin for each bin size its rule
uses, so the cost per capture does not grow with the length or density of the rule's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.llm.columns import (
    stash_columns,
    bind_once,
    restore_columns,
    url_host,
    url_path,
)
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.sources.storage import materialise

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"

# A rule's history is sorted in partitions of this many days, so a long history is spread over many tasks.
PERIOD_DAYS = 7

# A bin spans 2 ** shift microseconds, where shift is a multiple of the step. Open-ended intervals use the largest.
_SHIFT_STEP, _LARGEST_SHIFT = 3, 63

VERDICT_COLUMNS = ["blocked", "list_name", "rule", "valid_from", "valid_to"]


def build_validity_intervals(
    entries: DataFrame, period_days: float = PERIOD_DAYS
) -> DataFrame:
    """Build validity intervals from entries with ``list_name``, ``pattern``, ``action`` and ``listed_at``.

    A pattern is a domain, which also matches its subdomains, and an optional path, which also matches its subpaths.
    The action is ``block``, ``allow`` or ``remove``. The result has ``list_name``, the normalised ``rule``,
    ``blocked``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null while the entry is still active).

    For entries with the same list, rule and timestamp, block takes precedence over allow, and allow over remove.
    Entries without a domain, a timestamp or a known action are ignored. Null is treated as a regular list name.
    """
    priority = F.array_position(F.lit([REMOVE, ALLOW, BLOCK]), F.lower("action"))
    domain = F.regexp_replace(url_host("pattern"), r"^\*?\.", "")
    rule = F.array_join(F.array_prepend(_path_segments("pattern"), domain), "/")
    events = (
        entries.filter(
            domain.isNotNull() & F.col("listed_at").isNotNull() & (priority > 0)
        )
        .groupBy(
            "list_name",
            rule.alias("rule"),
            F.col("listed_at").cast("timestamp").alias("valid_from"),
        )
        .agg(F.max(priority).alias("strength"))
        .withColumns(
            {
                "history": F.struct("list_name", "rule"),
                "period": _period_index("valid_from", period_days),
            }
        )
    )
    next_period_from = F.lead(F.min("valid_from")).over(
        Window.partitionBy("history").orderBy("period")
    )
    periods = events.groupBy("history", "period").agg(
        next_period_from.alias("next_period_from")
    )
    next_in_period = F.lead("valid_from").over(
        Window.partitionBy("history", "period").orderBy("valid_from")
    )
    intervals = events.join(periods, ["history", "period"]).withColumn(
        "valid_to", F.coalesce(next_in_period, "next_period_from")
    )
    return (
        intervals.filter(F.col("strength") > 1)
        .withColumn("blocked", F.col("strength") == 3)
        .select(*VERDICT_COLUMNS)
    )


def with_verdicts(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add ``host`` and the :data:`VERDICT_COLUMNS` for each capture's ``url`` as of ``fetched_at``.

    ``intervals`` comes from :func:`build_validity_intervals`. The match with the longest domain, then the longest
    path, is used; ties go to block, then to the last list by name. All rows are returned. A row with no match, such as
    one with a null timestamp or a URL without a host, has ``blocked`` false and nulls in the other verdict columns.
    """
    rule_parts = F.split("rule", "/")
    intervals = materialise(
        intervals.withColumns(
            {
                "labels": F.size(F.split(rule_parts[0], r"\.")),
                "depth": F.size(rule_parts),
            }
        )
    )
    max_labels, max_depth = intervals.agg(F.max("labels"), F.max("depth")).first()

    capture_key = F.struct("url", F.col("fetched_at").cast("timestamp").alias("at"))
    rule = F.explode(_candidate_rules("url", max_labels or 1, max_depth or 1))
    lookups = captures.filter(url_host("url").isNotNull()).select(
        capture_key.alias("capture"), rule.alias("rule")
    )

    binned = explode_time_bins(intervals)
    fetched_at = F.col("capture.at")
    rule_shifts = binned.groupBy("rule").agg(F.collect_set("shift").alias("shifts"))
    probes = lookups.join(prepare_for_skewed_join(rule_shifts), "rule").select(
        "capture", "rule", F.explode("shifts").alias("shift")
    )
    matches = probes.withColumn("bin", _time_bin(F.unix_micros(fetched_at))).join(
        binned, ["rule", "shift", "bin"]
    )
    matches = matches.filter(
        (fetched_at >= F.col("valid_from"))
        & F.coalesce(fetched_at < F.col("valid_to"), F.lit(True))
    )
    decisions = matches.groupBy("capture").agg(
        F.max(F.struct("labels", "depth", *VERDICT_COLUMNS)).alias("decision")
    )

    joined = stash_columns(captures, capture=capture_key, host=url_host("url")).join(
        prepare_for_skewed_join(decisions), "capture", "left"
    )
    return restore_columns(
        joined.select("*", "decision.*").fillna({"blocked": False}),
        captures,
        ["host", *VERDICT_COLUMNS],
    )


def explode_time_bins(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per overlapping ``bin``, using the smallest bin size that fits its length."""
    start_us = F.unix_micros("valid_from")
    end_us = F.coalesce(F.unix_micros("valid_to") - 1, F.lit(2**63 - 1))
    duration_bits = F.log2(F.greatest(end_us.cast("double") - start_us + 1, F.lit(1.0)))
    shift = F.least(
        F.ceil(duration_bits / _SHIFT_STEP) * _SHIFT_STEP, F.lit(_LARGEST_SHIFT)
    ).cast("int")
    return intervals.withColumn("shift", shift).withColumn(
        "bin", F.explode(F.sequence(_time_bin(start_us), _time_bin(end_us)))
    )


def _time_bin(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("shift"))


def _period_index(timestamp: Column | str, period_days: float) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (period_days * 86_400))


def _path_segments(url_col: str) -> Column:
    return F.array_remove(F.split(url_path(url_col), "/"), "")


def _candidate_rules(url_col: str, max_labels: int, max_depth: int) -> Column:
    """Return every rule that could match a URL, limited to the maximum label count and depth of the listed rules."""

    def domain_suffixes(labels: Column) -> Column:
        sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
        return F.transform(
            sizes, lambda size: F.array_join(F.slice(labels, -size, size), ".")
        )

    def path_prefixes(domain: Column, segments: Column) -> Column:
        sizes = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_depth - 1)))
        return F.transform(
            sizes, lambda size: F.concat_ws("/", domain, F.slice(segments, 1, size))
        )

    suffixes = bind_once(F.split(url_host(url_col), r"\."), domain_suffixes)
    return bind_once(
        _path_segments(url_col),
        lambda segments: F.flatten(
            F.transform(suffixes, lambda domain: path_prefixes(domain, segments))
        ),
    )
