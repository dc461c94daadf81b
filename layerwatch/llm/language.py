"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language's model is a Zstandard raw-content dictionary, that is, plain sample text. Prediction needs no shuffle.
"""

import math
import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend
from layerwatch.llm.columns import utf8_bytes

UNDETERMINED = "und"

# Compress in chunks, because a long text's own earlier content becomes a better dictionary than any sample.
_CHUNK_BYTES = 4096

# Zstandard stores short inputs uncompressed regardless of the dictionary, unless padding makes compression worthwhile.
_PADDING_TEMPLATE = bytes(64) + b" %b " + bytes(64)

_NON_LANGUAGE_BYTES = (string.punctuation + string.digits).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)


def learn_dictionaries(
    labelled_docs: DataFrame,
    passages: int = 512,
    passage_chars: int = 512,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` from a bounded, deterministic sample of its ``text``.

    Samples at most ``passages`` distinct passages of ``passage_chars`` characters per language, each from a random
    offset in a random document. Raises ``ValueError`` if there are more than ``max_languages``, which also bounds the
    model size. Rows with a null label, or a text that is null or has no letters, are ignored.
    """
    valid_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    doc_counts = valid_docs.groupBy("lang").count().take(max_languages + 1)
    if len(doc_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not doc_counts:
        return {}

    # Oversample by a factor of two to allow for duplicates and sampling variance.
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in doc_counts
            for value in (lang, 2 * passages / count)
        )
    )
    sampled_docs = valid_docs.filter(
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11)
        < fractions[F.col("lang")] * 2.0**53
    )
    start = (
        F.pmod(
            F.xxhash64("text"), F.greatest(F.length("text") - passage_chars, F.lit(1))
        ).cast("int")
        + 1
    )
    passage = F.substring("text", start, F.lit(passage_chars)).cast("binary")
    hash_ordered = F.sort_array(
        F.collect_set(F.struct(F.xxhash64(passage), passage.alias("passage")))
    )
    samples = (
        sampled_docs.groupBy("lang")
        .agg(F.slice(hash_ordered["passage"], 1, passages))
        .collect()
    )
    return {
        lang: b" ".join(
            _normalise_text(text.decode(errors="replace")) for text in texts
        )
        for lang, texts in samples
    }


def with_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    compression_level: int = 6,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Identify the language of each ``text`` by compressing it in full with every dictionary.

    Retains all input columns, or only those in ``keep``, and adds:

    * ``best_language``: the language with the smallest compressed size, with ties broken by name;
    * ``margin``: the fraction of bytes that it saves over the runner-up, or 1 if there is none;
    * ``score``: its probability from 0 to 1, assuming each extra byte halves a language's likelihood;
    * ``language``: the best language, or ``und`` if the margin is below ``min_margin``.

    If a text is null or has no letters, or there are no dictionaries, both language columns are ``und`` and the margin
    and score are 0. Every row is returned, and its result depends on no column other than ``text``.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], object)
    samples = [dictionaries[lang] for lang in languages[:-1]]

    def predict_batch(texts: pa.Array) -> list:
        decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
        valid_rows = [
            row
            for row, text in enumerate(decoded)
            if samples and any(map(str.isalpha, text))
        ]
        best_idx = np.full(len(texts), -1)
        margin = np.zeros(len(texts))
        score = np.zeros(len(texts))
        if valid_rows:
            normalised = [_normalise_text(decoded[row]) for row in valid_rows]
            sizes = np.array(
                [
                    _compressed_sizes(normalised, sample, compression_level)
                    for sample in samples
                ]
            )
            best_size, second_size = np.sort(
                np.vstack([sizes, np.full(len(valid_rows), np.inf)]), axis=0
            )[:2]
            best_idx[valid_rows], margin[valid_rows] = (
                sizes.argmin(axis=0),
                1 - best_size / second_size,
            )
            score[valid_rows] = 1 / np.exp2(best_size - sizes).sum(axis=0)
        return [
            languages[best_idx],
            margin,
            score,
            languages[np.where(margin >= min_margin, best_idx, -1)],
        ]

    output_schema = "best_language string, margin double, score double, language string"
    return extend(docs, [utf8_bytes("text")], predict_batch, output_schema, keep)


def _normalise_text(text: str) -> bytes:
    return text.lower().encode().translate(_WHITESPACE_TO_SPACE, _NON_LANGUAGE_BYTES)


def _compressed_sizes(
    texts: Sequence[bytes], sample: bytes, compression_level: int
) -> list[int]:
    # The tables must be large enough to index the whole sample. Matches below min_match cost more than they save.
    table_bits = min(max(math.ceil(math.log2(len(sample))), 10), 20)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        compression_level,
        min_match=6,
        hash_log=table_bits,
        chain_log=table_bits,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
    return [
        sum(
            len(compress(_PADDING_TEMPLATE % text[start : start + _CHUNK_BYTES]))
            for start in range(0, len(text), _CHUNK_BYTES)
        )
        for text in texts
    ]
