"""Detect and collapse periodic runs (tandem repeats) of words in a text.

A run of period q is a matching diagonal when the text is compared with itself at lag q. It overlaps its shifted copy by
a guaranteed number of words, so it contains a k-gram of that length that recurs q words later. These pairs are the
seeds, and each is extended along its diagonal unless an earlier extension at the same lag already covers it.

The guaranteed overlap grows with the period, so longer lags are seeded with longer k-grams, and k is never less than
the lag. A k-gram therefore spans a full period and cannot recur within it. This makes it sufficient to pair each
occurrence with the next, and every lag found is a minimal period.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend

MIN_WORDS, MIN_REPEATS = 24, 3

_IS_WORD_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_UNIQUE = -1


class PeriodicRun(NamedTuple):
    """A span of ``length`` words, beginning at word index ``start``, that repeats every ``period`` words."""

    start: int
    length: int
    period: int


def with_periodic_runs(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan each full ``text`` without a shuffle. Return all input columns, or only those in ``keep``, plus:

    * ``runs``: every maximal :class:`PeriodicRun` with at least ``min_words`` words and ``min_repeats`` periods, sorted
      by start and then by period. Runs may overlap or be nested.
    * ``collapsed_text``: the text with the words after each run's first period removed, along with their leading
      whitespace. Everything else is preserved byte for byte.

    Words are compared exactly. A text that is null or has no words has no runs and is returned unchanged. Rows are
    processed independently, so duplicate rows are preserved.
    """
    if min_words < 1 or min_repeats < 3:
        raise ValueError("a run needs at least one word and three periods")

    def collapse_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        words, word_rows, word_ends = _split([text or b"" for text in texts])
        runs = [[] for _ in texts]
        is_dropped = np.zeros(len(words), bool)
        for start, length, period in find_runs(words, min_words, min_repeats):
            runs[word_rows[start]].append(
                (start - np.searchsorted(word_rows, word_rows[start]), length, period)
            )
            is_dropped[start + period : start + length] = True
        for row in np.unique(word_rows[is_dropped]):
            row_slice = slice(*np.searchsorted(word_rows, [row, row + 1]))
            texts[row] = _remove_words(
                texts[row], word_ends[row_slice], is_dropped[row_slice]
            )
        return [runs, texts]

    schema = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text binary"
    result_df = extend(
        docs, [F.col("text").cast("binary")], collapse_batch, schema, keep
    )
    return result_df.withColumn(
        "collapsed_text", F.col("collapsed_text").cast("string")
    )


def find_runs(
    words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> list[PeriodicRun]:
    """Return the periodic runs in a sequence of word ids, sorted by start and then by period."""
    min_overlap = max(min_words - min_words // min_repeats, min_repeats - 1)
    runs, max_seeded_lag = [], 0
    for k, positions, lags in _iter_repeated_ngrams(words):
        if 2 * k <= min_overlap:
            continue
        seeds = np.flatnonzero((max_seeded_lag < lags) & (lags <= k))
        seeds = seeds[np.argsort(positions[seeds])]
        max_seeded_lag = k
        # Seeds are processed left to right, so an uncovered seed marks the start of its diagonal.
        end_by_lag: dict[int, int] = {}
        for start, lag in zip(positions[seeds].tolist(), lags[seeds].tolist()):
            if start >= end_by_lag.get(lag, 0):
                end_by_lag[lag] = _first_mismatch(words, start + k, lag)
                if (length := end_by_lag[lag] + lag - start) >= max(
                    min_words, min_repeats * lag
                ):
                    runs.append(PeriodicRun(start, length, lag))
    return sorted(runs, key=lambda run: (run.start, run.period))


def _iter_repeated_ngrams(
    words: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For k = 1, 2, 4, ..., yield k, the positions of recurring k-grams, and the lag to each one's next occurrence.

    Uses prefix doubling: a k-gram's id is derived from the ids of its halves, so ids never collide, and a k-gram can
    recur only if both halves do.
    """
    k = 1
    positions = np.arange(len(words))
    keys = words
    while len(positions):
        order = np.argsort(keys, kind="stable")
        positions = positions[order]
        is_repeat = np.diff(keys[order]) == 0
        earlier = positions[:-1][is_repeat]
        later = positions[1:][is_repeat]
        yield k, earlier, later - earlier

        ngram_ids = np.full(len(words) + 1, _UNIQUE)
        ngram_ids[earlier] = ngram_ids[later] = np.cumsum(~is_repeat)[is_repeat]
        positions = np.flatnonzero(
            (ngram_ids[:-k] != _UNIQUE) & (ngram_ids[k:] != _UNIQUE)
        )
        k, keys = 2 * k, ngram_ids[positions] * len(words) + ngram_ids[positions + k]


def _first_mismatch(words: np.ndarray, place: int, lag: int) -> int:
    """Return the first index at or after ``place`` whose word is not repeated ``lag`` words later."""
    chunk_size, end = 64, len(words) - lag
    while place < end:
        stop = min(place + chunk_size, end)
        if (mismatches := words[place:stop] != words[place + lag : stop + lag]).any():
            return place + int(mismatches.argmax())
        place, chunk_size = stop, 2 * chunk_size
    return end


def _split(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on whitespace and return each word's id, the index of its text, and its end offset in that text.

    Two words share an id only if they are equal and belong to the same text.
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    in_word = _IS_WORD_BYTE[data]
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    buffers = [
        None,
        pa.py_buffer(np.r_[0, np.cumsum(ends - starts)]),
        pa.py_buffer(data[in_word]),
    ]
    vocab_ids = (
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        .dictionary_encode()
        .indices
    )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    word_rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    return (
        word_rows << 32 | vocab_ids.to_numpy(),
        word_rows,
        ends - text_starts[word_rows],
    )


def _remove_words(text: bytes, word_ends: np.ndarray, is_dropped: np.ndarray) -> bytes:
    """Remove the words flagged in ``is_dropped`` from a text. The first word must not be flagged."""
    bounds = [0, *word_ends[np.diff(is_dropped, append=False)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
