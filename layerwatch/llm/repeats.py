"""Exact substring deduplication with suffix arrays.

A single suffix array would be many times the size of the corpus, so the suffixes are partitioned by content instead:

1. Split texts into segments (``segments.py``). Suffixes can share a long prefix only if their segments have the same
   anchor, so segments with a unique anchor are dropped. Up to this point, only hashes are shuffled.
2. Deduplicate identical segments, keyed by size and two 64-bit hashes, into one string with a count.
3. Fetch the strings of each anchor and scan their suffix array for maximal repeats (``suffix_array.py``). An anchor
   with too many strings is sub-partitioned by the hash of the repeats' first bytes.
4. Join each occurrence in a string back to all copies of that string.

Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Documents are ordered by ``doc_id``,
nulls last. Rows with the same id are ordered by a hash of the text, and are treated as one document if their text
is also identical.
"""

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwatch.llm import segments
from layerwatch.llm.batches import extend, map_groups, split_batch, find_run_boundaries
from layerwatch.llm.columns import (
    DOCUMENT_KEY,
    stashed_column_names,
    stash_columns,
    document_key_columns,
    restore_columns,
    utf8_bytes,
)
from layerwatch.llm.suffix_array import (
    SuffixArray,
    filter_left_diverse_subtrees,
    iter_maximal_intervals,
    build_suffix_array,
)
from layerwatch.operators.partitioning import prepare_for_skewed_join
from layerwatch.sources.storage import materialise

MIN_LENGTH = 100

# Target maximum number of strings per suffix array.
STRINGS_PER_PART = 4096

POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]

_FIRST_POSITION_COLUMNS = [f"first_{name}" for name in POSITION_COLUMNS]
_STRING_KEY = ["anchor", "content", "size"]
_SEGMENT_COLUMNS = [*POSITION_COLUMNS, *_STRING_KEY, "surplus"]

# Segment this many bytes at a time so that the hashes stay in the CPU cache.
_CUT_BYTES = 1 << 16


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep: Sequence[str] | None = None,
    part_strings: int = STRINGS_PER_PART,
) -> DataFrame:
    """Remove from each ``text`` all bytes covered by a ``min_length``-byte window that starts earlier in the corpus too.

    Returns all input columns, or only those in ``keep``, plus ``removed`` (the maximal removed ranges, from ``start``
    to ``end`` exclusive) and ``kept_bytes`` (the remaining bytes). A removal may split a multi-byte character; use
    ``make_valid_utf8`` to repair the result.

    Every row is returned. Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged.
    """
    occurrences = _find_occurrences(docs, min_length, part_strings, every_member=False)
    duplicates = occurrences.filter(
        F.struct(*POSITION_COLUMNS)
        != F.struct(*(F.col(f"first_{name}").alias(name) for name in POSITION_COLUMNS))
    )
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans = materialise(
        duplicates.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(span)).alias("spans")
        )
    )

    passthrough = docs if keep is None else docs.select(*keep)
    with_spans = stash_columns(
        docs, keep, **document_key_columns(), data=utf8_bytes("text")
    ).join(spans, DOCUMENT_KEY, "left")
    schema = "removed array<struct<start:int,end:int>>, kept_bytes binary"
    deduplicated = extend(
        with_spans,
        [F.col("data"), F.col("spans")],
        _remove_spans,
        schema,
        stashed_column_names(passthrough),
    )
    return restore_columns(deduplicated, passthrough, ["removed", "kept_bytes"])


def find_repeat_starts(
    docs: DataFrame, min_length: int = MIN_LENGTH, part_strings: int = STRINGS_PER_PART
) -> DataFrame:
    """Return each document's sorted ``starts``: the offsets at which a maximal repeat may begin.

    If a position is included, so is every other position that begins with the same window.
    """
    occurrences = _find_occurrences(docs, min_length, part_strings, every_member=True)
    return occurrences.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's document key and its text as UTF-8 bytes in ``data``."""
    return stash_columns(docs, [], **document_key_columns(), data=utf8_bytes("text"))


def _find_occurrences(
    docs: DataFrame, min_length: int, part_strings: int, every_member: bool
) -> DataFrame:
    """Return the position, length and first occurrence of the repeats that are maximal within segments."""
    if min_length < 16:
        raise ValueError("repeats must be at least 16 bytes long")
    texts = select_keyed_texts(docs).filter(F.length("data") >= min_length)
    candidates = materialise(
        _segments_with_shared_anchor(texts, min_length, fold_runs=not every_member)
    )
    strings = _fetch_segment_bytes(
        texts,
        materialise(_select_distinct_segments(candidates, part_strings)),
        min_length,
    )

    def scan_chunk(chunk: pa.RecordBatch, group_bounds: np.ndarray) -> list:
        return _scan(chunk, group_bounds, min_length, every_member)

    schema = "anchor bigint, content bigint, size int, offset int, length int, "
    schema += (
        "first_no_id boolean, first_doc bigint, first_version bigint, first_start int"
    )
    strings = strings.repartition("anchor", "part").distinct()
    members = materialise(
        map_groups(strings, ["anchor", "part"], scan_chunk, schema, chunk_rows=1024)
    )
    # A collapsed run duplicates the segment before it in full, so extend whole-segment matches to the end of the run.
    length = F.col("length") + F.when(
        F.col("length") == F.col("size"), F.col("surplus")
    ).otherwise(0)
    occurrences = candidates.join(members, _STRING_KEY).withColumns(
        {"start": F.col("start") + F.col("offset"), "length": length}
    )
    return occurrences.select(*POSITION_COLUMNS, "length", *_FIRST_POSITION_COLUMNS)


def _segments_with_shared_anchor(
    texts: DataFrame, min_length: int, fold_runs: bool
) -> DataFrame:
    def segment_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        result = segments.cut(chunk.column("data").to_pylist(), min_length, fold_runs)
        fields = [
            result.start.astype(np.int32),
            result.anchor,
            result.content,
            result.size.astype(np.int32),
        ]
        columns = [
            *chunk.select(DOCUMENT_KEY).take(result.text).columns,
            *fields,
            result.surplus.astype(np.int32),
        ]
        return pa.record_batch(columns, _SEGMENT_COLUMNS)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            segmented = pa.concat_batches(
                map(segment_chunk, split_batch(batch, "data", _CUT_BYTES))
            )
            _, first_indices, inverse, counts = np.unique_all(
                segmented.column("anchor").to_numpy()
            )
            salt = np.arange(1, len(segmented) + 1, dtype=np.int32)
            salt[first_indices] = 0
            yield segmented.append_column("salt", pa.array(salt)).append_column(
                "shared", pa.array(counts[inverse] > 1)
            )

    # An anchor that recurs within a batch is already known to be shared. One of its segments stays unsalted so that
    # other batches can match it; the rest are salted to keep a very common anchor from skewing a single task.
    schema = "no_id boolean, doc bigint, version bigint, start int, anchor bigint, content bigint, size int"
    salted = texts.mapInArrow(
        segment_batches, f"{schema}, surplus int, salt int, shared boolean"
    )
    counted = salted.withColumn(
        "met", F.count("*").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter(F.col("shared") | (F.col("met") > 1)).select(
        *_SEGMENT_COLUMNS
    )


def _select_distinct_segments(candidates: DataFrame, part_strings: int) -> DataFrame:
    """Group distinct segments by the document they first occur in, each with its anchor's partition count."""
    strings = candidates.groupBy(*_STRING_KEY).agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("first"), F.count("*").alias("copies")
    )
    part_counts = strings.groupBy("anchor").agg(
        F.ceil(F.count("*") / part_strings).alias("parts")
    )
    strings = strings.join(
        prepare_for_skewed_join(part_counts.filter(F.col("parts") > 1)),
        "anchor",
        "left",
    ).fillna({"parts": 1})
    segment_list = F.collect_list(
        F.struct("first.start", *_STRING_KEY, "copies", "parts")
    )
    return strings.groupBy(
        *(F.col(f"first.{name}").alias(name) for name in DOCUMENT_KEY)
    ).agg(segment_list.alias("wanted"))


def _fetch_segment_bytes(
    texts: DataFrame, distinct_segments: DataFrame, min_length: int
) -> DataFrame:
    """Fetch each segment's bytes, with one row for each partition of its anchor that any of its windows hashes to."""

    def slice_segments(data: pa.Array, segment_lists: pa.Array) -> list:
        text_bytes = data.to_pylist()
        flattened = segment_lists.flatten()
        columns = (
            segment_lists.value_parent_indices(),
            flattened.field("start"),
            flattened.field("size"),
        )
        locations = zip(*(column.to_pylist() for column in columns))
        slices = pa.array(
            [text_bytes[row][start : start + size] for row, start, size in locations],
            pa.binary(),
        )
        return [
            pa.ListArray.from_arrays(
                segment_lists.offsets.to_numpy() - segment_lists.offsets[0].as_py(),
                slices,
            )
        ]

    inputs = [F.col("data"), F.col("wanted")]
    fetched = extend(
        texts.join(distinct_segments, DOCUMENT_KEY),
        inputs,
        slice_segments,
        "data array<binary>",
        [*DOCUMENT_KEY, "wanted"],
    )
    strings = fetched.select(*DOCUMENT_KEY, F.inline(F.arrays_zip("wanted", "data")))
    window_part_ids = F.transform(
        F.sequence(F.lit(1), F.col("size") - min_length + 1),
        lambda start: F.crc32(F.substring("data", start, F.lit(min_length)))
        % F.col("parts"),
    )
    part_ids = F.when(F.col("parts") > 1, F.array_distinct(window_part_ids)).otherwise(
        F.array(F.lit(0))
    )
    return strings.select(*DOCUMENT_KEY, "wanted.*", "data").withColumn(
        "part", F.explode_outer(part_ids)
    )


def _scan(
    chunk: pa.RecordBatch, group_bounds: np.ndarray, min_length: int, every_member: bool
) -> list:
    """Find the members (occurrences) of the maximal repeats in a chunk of strings grouped by anchor.

    Unless ``every_member`` is set, return only enough members to cover all later occurrences. For each repeat, these
    are the earliest suffixes of its children in the suffix tree; any other member is covered by a longer repeat that
    starts at the same byte.
    """
    strings = chunk.column("data").to_pylist()
    group_sizes = np.diff(group_bounds)
    columns = {
        name: chunk.column(name).to_numpy(zero_copy_only=False)
        for name in chunk.schema.names
        if name != "data"
    }
    # All windows within a string are distinct, so an anchor's only string can repeat only as a whole.
    window_counts = np.where(
        np.repeat(group_sizes, group_sizes) > 1, columns["size"] - min_length + 1, 1
    )
    suffixes = build_suffix_array(
        strings, np.repeat(np.arange(len(group_sizes)), group_sizes), window_counts
    )
    suffixes = filter_left_diverse_subtrees(suffixes, min_length)

    positions = [columns[name][suffixes.string] for name in POSITION_COLUMNS]
    positions[-1] += suffixes.offset
    corpus_order = np.argsort(np.lexsort(positions[::-1])).tolist()
    cumulative_copies = np.r_[0, np.cumsum(columns["copies"][suffixes.string])].tolist()
    string_indices = suffixes.string.tolist()
    offsets = suffixes.offset.tolist()
    part_ids = columns["part"].tolist()
    part_counts = columns["parts"].tolist()

    members = []
    for repeat in iter_maximal_intervals(suffixes, corpus_order):
        row = string_indices[repeat.begin]
        start = offsets[repeat.begin]
        is_repeated = (
            cumulative_copies[repeat.end] - cumulative_copies[repeat.begin] > 1
        )
        if (
            is_repeated
            and zlib.crc32(strings[row][start : start + min_length]) % part_counts[row]
            == part_ids[row]
        ):
            ranks = range(repeat.begin, repeat.end) if every_member else repeat.heads
            members += [(rank, repeat.length, repeat.earliest) for rank in ranks]

    members = np.array(members, int).reshape(-1, 3)
    rank, length, earliest = (
        members if every_member else members[_covering_mask(suffixes, *members.T)]
    ).T
    key_columns = [columns[name][suffixes.string[rank]] for name in _STRING_KEY]
    return [
        *key_columns,
        suffixes.offset[rank],
        length,
        *(values[earliest] for values in positions),
    ]


def _covering_mask(
    suffixes: SuffixArray, rank: np.ndarray, length: np.ndarray, earliest: np.ndarray
) -> np.ndarray:
    """Select whole-string members, since their copies are duplicates, and later occurrences not nested in another."""
    string_indices = suffixes.string[rank]
    starts = suffixes.offset[rank]
    duplicates = np.flatnonzero(rank != earliest)
    duplicates = duplicates[
        np.lexsort((starts[duplicates], string_indices[duplicates]))
    ]
    running_max_end = np.maximum.accumulate(
        (string_indices << 32 | starts + length)[duplicates]
    )
    mask = (starts == 0) & (length == suffixes.length[rank])
    mask[duplicates[find_run_boundaries(running_max_end)[:-1]]] = True
    return mask


def _remove_spans(data: pa.Array, spans: pa.Array) -> tuple[list, list]:
    removed_spans, kept_bytes = [], []
    for text, sorted_spans in zip(data.to_pylist(), spans.to_pylist()):
        merged_spans = []
        for span in sorted_spans or ():
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        offsets = [
            0,
            *(offset for merged in merged_spans for offset in merged.values()),
            len(text),
        ]
        removed_spans.append(merged_spans)
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return removed_spans, kept_bytes
