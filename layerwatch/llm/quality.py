"""Quality filtering: per-document metrics, and removal of boilerplate lines repeated across a host's documents.

Only built-in Spark functions are used, and lines are shuffled as hashes. If there are few distinct boilerplate lines,
their hashes are sent to every task and documents are cleaned without a shuffle. Otherwise documents are joined with
their boilerplate lines, and the text is shuffled only if the caller selects the cleaned text. Both strategies give the
same result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.columns import (
    WORD_PATTERN,
    stash_columns,
    bind_once,
    null_to_empty,
    restore_columns,
    word_count,
    words,
)
from layerwatch.operators.partitioning import (
    broadcast_if_small,
    prepare_for_skewed_join,
)
from layerwatch.sources.storage import materialise

SYMBOL_PATTERN = r"[#*$%&|<>]"

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

BROADCAST_SPELLINGS = 16_384
"""Maximum number of boilerplate line hashes (eight bytes each) to broadcast to every task."""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    Attributes:
        min_words: Documents with fewer words fail.
        max_repeat_percent: Documents with a higher percentage of their words in repeated trigrams fail.
        max_line_share: A line in more than this fraction of its host's documents is boilerplate.
        min_line_documents: A line in at most this many documents is never boilerplate, however small the host.
        max_line_documents: A line in more than this many documents is always boilerplate, however large the host.
        max_removed_percent: Documents that lose a higher percentage of their words as boilerplate are rejected.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.01
    min_line_documents: int = 5
    max_line_documents: int = 10_000
    max_removed_percent: int = 50


def with_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Evaluate each document's quality from its ``text`` and the other documents of its ``host``.

    Adds the :data:`METRIC_COLUMNS`, computed on the original text, and:

    * ``base_failed``: whether the text is too short or too repetitive;
    * ``n_removed_lines``, ``n_removed_words``: the amount of boilerplate found by :func:`find_boilerplate_lines`;
    * ``clean_text``: the text with those lines removed;
    * ``kept``: whether the document passed the base checks and is within ``max_removed_percent``.

    Null and empty texts have no words and fail; a null text stays null. A null host is treated like any other host.
    No rows are dropped, and rows with the same host and text get the same result.
    """
    result_df = _with_quality_metrics(
        docs, find_boilerplate_lines(docs, rules, host), host
    )
    removed = F.col("removed")
    result_df = result_df.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words)
            | (
                100 * F.col("n_repeat_words")
                > rules.max_repeat_percent * F.col("n_words")
            ),
            "n_removed_lines": F.size(removed).cast("long"),
            "n_removed_words": F.aggregate(
                removed["words"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ),
            "clean_text": F.when(F.size(removed) == 0, F.col("text")).otherwise(
                _remove_lines(F.col("text"), F.col("removed.number"))
            ),
        }
    )
    exceeds_removal_limit = 100 * F.col(
        "n_removed_words"
    ) > rules.max_removed_percent * F.col("n_words")
    # With OR, Spark would push half of a filter on this column below the join and compute the metrics five times.
    result_df = result_df.withColumn(
        "kept", ~F.greatest("base_failed", exceeds_removal_limit)
    )
    return restore_columns(
        result_df,
        docs,
        [
            *METRIC_COLUMNS,
            "base_failed",
            "kept",
            "n_removed_lines",
            "n_removed_words",
            "clean_text",
        ],
    )


def find_boilerplate_lines(
    docs: DataFrame, rules: QualityRules, host: str
) -> DataFrame:
    """Return the lines to remove: ``document``, ``number``, ``words`` and ``spelling`` (a hash of host and raw line).

    Lines are compared after lowercasing, collapsing whitespace and normalising numbers. Identical texts from a host
    count as one document, so a text does not become boilerplate by being crawled many times.
    """
    lines_df = docs.select(
        F.xxhash64(host).alias("host"),
        _document_hash(host).alias("document"),
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines_df = lines_df.filter(F.col("line").rlike(WORD_PATTERN)).withColumn(
        "spelling", F.xxhash64("host", "line")
    )
    lines_df = materialise(
        lines_df.withColumns(
            {"words": word_count("line"), "line": F.xxhash64(_normalise_line("line"))}
        )
    )

    host_sizes_df = lines_df.groupBy("host").agg(
        F.count_distinct("document").alias("host_documents")
    )
    threshold = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.max_line_documents)
    )
    frequent_df = (
        lines_df.groupBy("host", "line")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(F.col("documents") > rules.min_line_documents)
        .join(prepare_for_skewed_join(host_sizes_df), "host")
        .filter(F.col("documents") > threshold)
    )
    frequent_df = broadcast_if_small(
        materialise(frequent_df.select("host", "line")), BROADCAST_SPELLINGS
    )
    return lines_df.join(frequent_df, ["host", "line"], "semi").select(
        "document", "number", "words", "spelling"
    )


def measures(text: Column | str) -> Column:
    """Return a struct of the :data:`METRIC_COLUMNS` for a text.

    The fields count words, code points in words, :data:`SYMBOL_PATTERN` matches, non-blank lines that duplicate an
    earlier line, and words covered by a trigram that occurs more than once.
    """
    text = null_to_empty(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(found: Column) -> Column:
        values = [
            F.size(found),
            F.length(F.array_join(found, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            bind_once(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _count_repeated_words(found),
        ]
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return bind_once(words(text), build_metrics)


def _with_quality_metrics(
    docs: DataFrame, boilerplate_df: DataFrame, host: str
) -> DataFrame:
    """Stash the input columns and add the metrics and ``removed``, an array of each line's ``number`` and ``words``."""
    line_hashes = (
        boilerplate_df.select("spelling").distinct().take(BROADCAST_SPELLINGS + 1)
    )
    if len(line_hashes) > BROADCAST_SPELLINGS:
        removed_df = boilerplate_df.groupBy("document").agg(
            F.collect_set(F.struct("number", "words")).alias("removed")
        )
        metrics_df = stash_columns(
            docs,
            text=F.col("text"),
            document=_document_hash(host),
            measures=measures("text"),
        )
        metrics_df = metrics_df.select("*", "measures.*").join(
            prepare_for_skewed_join(removed_df), "document", "left"
        )
        return metrics_df.withColumn("removed", F.coalesce("removed", F.array()))

    def match_boilerplate(line: Column, line_number: Column) -> Column:
        is_boilerplate = F.xxhash64(F.xxhash64(host), line).isin(
            [row.spelling for row in line_hashes]
        )
        return F.when(
            is_boilerplate,
            F.struct(line_number.alias("number"), word_count(line).alias("words")),
        )

    removed = F.array_compact(
        F.transform(F.split(null_to_empty("text"), "\n"), match_boilerplate)
    )
    # The generator blocks predicate pushdown, so metrics are computed once per text however often they are referenced.
    exploded = F.explode(
        F.array(F.struct(measures("text").alias("measures"), removed.alias("removed")))
    )
    return stash_columns(docs, text=F.col("text"), found=exploded).select(
        "*", "found.measures.*", "found.removed"
    )


def _count_repeated_words(found: Column) -> Column:
    n_trigrams = F.size(found) - 2
    shifted = [
        F.slice(found, shift + 1, n_trigrams).alias(name)
        for shift, name in enumerate("abc")
    ]

    def count_covered_words(trigrams: Column) -> Column:
        def equals_previous(idx: Column) -> Column:
            current = trigrams[idx]
            previous = trigrams[idx - 1]
            return (
                (current["c"] == previous["c"])
                & (current["b"] == previous["b"])
                & (current["a"] == previous["a"])
            )

        def word_positions(idx: Column) -> Column:
            return F.array(
                *(
                    trigrams[idx - offset]["start"] + shift
                    for offset in range(2)
                    for shift in range(3)
                )
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1), equals_previous
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(duplicate_indices, word_positions)))
        )

    sorted_trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_trigrams).alias("start"))
    )
    return F.when(
        n_trigrams > 1, bind_once(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _document_hash(host: str) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", F.xxhash64(host), "text")))


def _normalise_line(line: str) -> Column:
    normalised = F.trim(F.regexp_replace(F.lower(line), r"\s{2,}|[\x09-\x0D]", " "))
    return F.regexp_replace(normalised, r"\d+", "0")


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda idx: lines[idx]), "\n")

    return bind_once(F.split(text, "\n"), join_remaining)
