"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are split into pre-tokens, which are deduplicated per batch and encoded in one of two ways. Most match a
vocabulary entry exactly and need a single lookup in a minimal perfect hash. The rest are merged from their bytes,
lowest rank first, using a heap over a linked list, so even a very long pre-token takes O(n log n) steps. No shuffle is
required.
"""

import base64
import os
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend
from layerwatch.llm.columns import utf8_bytes
from layerwatch.llm.perfect_hash import PerfectHash

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that this vocabulary was built for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-task merge cache: number of entries, and bytes per cached pre-token.
_MEMO_ENTRIES, _MEMO_BYTES = 120_000, 64


class Tokenizer:
    """Byte-level BPE tokenizer whose token ranks are also the token ids. There are no special tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._memo: dict[bytes, tuple[int, ...]] = {}

        tokens = list(ranks)
        ids = np.fromiter(ranks.values(), np.int32)
        self._hash = PerfectHash(tokens)
        slot_order = np.argsort(self._hash.slots(tokens))
        self._slot_tokens = pa.array(tokens).take(slot_order)
        self._slot_ids = ids[slot_order]
        id_to_token = dict(zip(ranks.values(), tokens))
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(ids.max() + 1)]
        )

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a file with one Base64 token and rank per line, by default ``$TOKENIZER_DIR``/:data:`VOCABULARY_FILE`."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb"
        ) as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Invalid UTF-8 bytes are read as replacement characters.

        Duplicate texts in a batch, such as the adjacent copies that a data mix produces, are encoded only once.
        """
        text_dict = texts.dictionary_encode()
        unique_texts = (
            text.decode(errors="replace") for text in text_dict.dictionary.to_pylist()
        )
        pre_tokens = [
            self._pattern.findall(text, concurrent=False) for text in unique_texts
        ]
        token_dict = (
            pa.array(list(chain.from_iterable(pre_tokens)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids = self._resolve(token_dict.dictionary).take(token_dict.indices)
        offsets = ids.offsets.take(np.cumsum([0, *map(len, pre_tokens)]))
        return pa.ListArray.from_arrays(offsets, ids.values).take(text_dict.indices)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat = ids.flatten()
        valid = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._tokens)))
        offsets = np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))].astype(np.int32)
        tokens = pa.ListArray.from_arrays(
            offsets,
            self._tokens.take(pc.if_else(valid, flat, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")

    def _resolve(self, unique_pre_tokens: pa.Array) -> pa.ListArray:
        pre_tokens = unique_pre_tokens.to_numpy(zero_copy_only=False)
        slots = self._hash.slots(pre_tokens)
        in_vocab = pc.equal(self._slot_tokens.take(slots), unique_pre_tokens).to_numpy(
            zero_copy_only=False
        )
        hits = pa.ListArray.from_arrays(
            np.arange(in_vocab.sum() + 1, dtype=np.int32),
            self._slot_ids[slots[in_vocab]],
        )
        get_cached = self._memo.get
        misses = pa.array(
            [
                get_cached(piece) or self._merge(piece)
                for piece in pre_tokens[~in_vocab]
            ],
            hits.type,
        )
        indices = (
            np.where(in_vocab, np.cumsum(in_vocab), len(hits) + np.cumsum(~in_vocab))
            - 1
        )
        return pa.concat_arrays([hits, misses]).take(indices)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Apply BPE merges in rank order, leftmost first on ties. Parts are identified by their start offset."""
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))

        ids = tuple(
            [
                get_rank(piece[start:end])
                for start, end in enumerate(next_start[:size])
                if end
            ]
        )
        if size <= _MEMO_BYTES and len(self._memo) < _MEMO_ENTRIES:
            self._memo[piece] = ids
        return ids


def with_token_ids(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` without truncation and append ``token_ids`` to all columns, or only to those in ``keep``.

    Duplicate rows are preserved. Null and empty texts produce an empty array. With ``round_trip``, the ids are also
    decoded to bytes in the same pass and added as ``decoded``.
    """

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode(texts)
        return [ids, tokenizer.decode(ids)] if round_trip else [ids]

    return extend(
        docs,
        [utf8_bytes("text")],
        tokenize,
        "token_ids array<int>" + ", decoded binary" * round_trip,
        keep,
    )


def with_decoded_bytes(
    df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, null if the array is null or contains a null or unknown id."""
    return extend(
        df,
        [F.col("token_ids")],
        lambda ids: [tokenizer.decode(ids)],
        "decoded binary",
        keep,
    )
