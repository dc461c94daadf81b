"""Detect and redact credentials: high-recall regexes find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings and shipped to the executors, so a scan is a single pass with no shuffle.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.llm.batches import extend
from layerwatch.llm.columns import null_to_empty, utf8_bytes
from layerwatch.llm.forest import RandomForest, fit_forest
from layerwatch.sources.storage import SharedFolder, materialise

REDACTION = "[SECRET]"

_MODEL_FILE = "secret_model.json"

_SECRET_NAME_PATTERN = r"(?i:key|token|secret|password|passwd|pass|pwd|credentials?)"

# Candidate patterns by kind, each with a single capture group for the value. The first match takes precedence.
CANDIDATE_PATTERNS = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s+([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]+)*)\s*-----END",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": _SECRET_NAME_PATTERN
    + r"[\"']?[ \t]*[:=]>?[ \t]*[\"']?([^\s\"',;]{6,})",
    "opaque_string": r"([\w+/-]{16,}(?:\.[\w-]{16,})*={0,2})",
}

# Publicly documented key prefixes of common services.
KEY_PREFIXES = tuple(
    "AIza AKIA ASIA dop_v1_ eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ shpat_ sk- sk_live_ xoxb- "
    "xoxp-".split()
)

# Keywords in a candidate's value, context or path that indicate a secret or a false positive.
PASSWORD_WORDS = frozenset("pass passwd password pwd".split())
SECRET_WORDS = PASSWORD_WORDS.union(
    "access api apikey auth authorization bearer credential key private secret token".split()
)
BENIGN_WORDS = frozenset(
    "certificate checksum commit digest dummy etag example hash id integrity invoice md number order placeholder "
    "public reference revision sample serial sha ssh tracking uuid".split()
)
PLACEHOLDER_WORDS = frozenset(
    "change changeme dummy empty example false here hidden insert none null optional placeholder redacted replace "
    "required sample string todo undefined your".split()
)
SECRET_PATHS = frozenset(
    "conf config credentials deploy env pem prod production secrets settings".split()
)
BENIGN_PATHS = frozenset(
    "doc docs example examples fixtures lock mock readme sample sum test tests".split()
)

_ANY_CANDIDATE_PATTERN = re.compile("|".join(CANDIDATE_PATTERNS.values()), re.ASCII)
_PLAIN_WORDS_PATTERN = re.compile(r"[A-Z]?[a-z/-]*|[A-Z/-]*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_URL_CONTEXT_PATTERN = re.compile(r"(?://|\w\.\w+/)\S*\Z|\w\.\Z")
_URL_USERINFO_PATTERN = re.compile(r"://[^\s:/@]+:\Z")
_CHAR_CLASS_TABLE = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
)
_CONTEXT_CHARS = 48
_SHORTEST_WORD = 3
_LONGEST_WORD = 16


class Candidate(NamedTuple):
    """A potential secret at code point offsets ``start`` to ``end`` (exclusive), with its surrounding context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


class SecretModel(NamedTuple):
    """A trained random forest and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: frozenset[str]


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the matches of :data:`CANDIDATE_PATTERNS`, skipping ``opaque_string`` matches that are plain words."""
    for match in _ANY_CANDIDATE_PATTERN.finditer(text):
        kind, (start, end) = list(CANDIDATE_PATTERNS)[match.lastindex - 1], match.span(
            match.lastindex
        )
        if kind != "opaque_string" or not _PLAIN_WORDS_PATTERN.fullmatch(
            text, start, end
        ):
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield Candidate(kind, start, end, text[start:end], before, after)


def features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list[float]:
    """Compute a candidate's feature vector from its length, characters, dictionary coverage, path and context."""
    length = len(value)
    char_classes = value.translate(_CHAR_CLASS_TABLE)
    transitions = Counter(pairwise(char_classes))
    value_words = _split_identifier(value)
    path_words = set(_split_identifier(path))
    preceding_words = _split_identifier(before)
    contexts = preceding_words[-1:], preceding_words[-3:], _split_identifier(after)[:2]
    return [
        length,
        *(char_classes.count(char_class) / length for char_class in "aA0"),
        sum(character in string.hexdigits for character in value) / length,
        sum(character in "()[]{}<>" for character in value),
        -sum(count * math.log2(count / length) for count in Counter(value).values())
        / length,
        sum(count for (first, second), count in transitions.items() if first != second)
        / length,
        (transitions["a", "A"] + transitions["A", "a"]) / length,
        sum(transitions[letter, "0"] + transitions["0", letter] for letter in "aA")
        / length,
        sum(abs(ord(first) - ord(second)) <= 1 for first, second in pairwise(value))
        / length,
        sum(_count_dictionary_letters(word, dictionary) for word in value_words)
        / length,
        sum(character in "_-./" for character in value),
        length - len(value.rstrip(string.digits + "!#$%&*?@")),
        *(
            sum(word in keywords for word in value_words)
            for keywords in (SECRET_WORDS, PLACEHOLDER_WORDS)
        ),
        value.startswith(KEY_PREFIXES),
        len(path_words & SECRET_PATHS),
        len(path_words & BENIGN_PATHS),
        *(
            sum(word in keywords for word in context)
            for keywords in (SECRET_WORDS, BENIGN_WORDS)
            for context in contexts
        ),
        before.rstrip("\"' \t>").endswith(("=", ":")),
        before.endswith((" ", "\n")),
        after.startswith(('"', "'", "@")),
        not PASSWORD_WORDS.isdisjoint(preceding_words[-1:])
        or bool(_URL_USERINFO_PATTERN.search(before)),
        bool(_URL_CONTEXT_PATTERN.search(before)),
    ]


def find_frequent_words(docs: DataFrame, size: int = 30_000) -> frozenset[str]:
    """Build a dictionary for :func:`features` from the ``size`` most frequent ASCII words that occur more than once."""
    pattern = (
        rf"(?<![A-Za-z0-9])[A-Za-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?![A-Za-z0-9])"
    )
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    )
    word_counts = materialise(
        words.groupBy(F.lower("word").alias("word")).count().filter(F.col("count") > 1)
    )

    # Derive a minimum count from a histogram first; otherwise every partition would send its own top-N list.
    buckets = word_counts.groupBy(F.floor(F.log2("count"))).agg(
        F.min("count").alias("least"), F.count("*").alias("words")
    )
    buckets = sorted(buckets.collect(), reverse=True)
    running_totals = accumulate(bucket.words for bucket in buckets)
    min_count = next(
        (
            bucket.least
            for bucket, total in zip(buckets, running_totals)
            if total >= size
        ),
        0,
    )
    ranked = word_counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    return frozenset(row.word for row in ranked.take(size))


def train_secret_model(
    findings: DataFrame, dictionary: frozenset[str], max_findings: int = 100_000
) -> SecretModel:
    """Train a model on findings with the columns ``value``, ``before``, ``after``, ``path`` and label ``is_secret``.

    At most ``max_findings`` rows are sampled, by hash. Rows without a value or label are dropped; other nulls are
    treated as empty strings. Raises ``ValueError`` if no rows remain.
    """
    inputs = [null_to_empty(name) for name in ("value", "before", "after", "path")]
    valid_findings = findings.filter(
        (F.length("value") > 0) & F.col("is_secret").isNotNull()
    )
    sample = valid_findings.orderBy(F.xxhash64(*inputs), "is_secret").limit(
        max_findings
    )

    def compute_features(*columns: pa.Array) -> list:
        rows = zip(*(column.to_pylist() for column in columns))
        return [[np.array(features(*row, dictionary), float) for row in rows]]

    examples = materialise(
        extend(
            sample,
            inputs,
            compute_features,
            "features array<double>",
            keep=["is_secret"],
        )
    )
    if examples.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    return SecretModel(
        fit_forest(examples.withColumnRenamed("is_secret", "label")), dictionary
    )


def save_secret_model(spark: SparkSession, model: SecretModel, folder: str) -> None:
    """Save a model to ``folder``, overwriting any existing one, so later scans can skip word counting and training."""
    forest = {
        name: np.asarray(values).tolist()
        for name, values in model.forest._asdict().items()
    }
    payload = {
        "features": _feature_count(),
        "forest": forest,
        "dictionary": sorted(model.dictionary),
    }
    SharedFolder(spark, folder).write_json(_MODEL_FILE, payload)


def load_secret_model(spark: SparkSession, folder: str) -> SecretModel:
    """Load a saved model, raising an error if it is missing or was trained on a different number of features."""
    payload = SharedFolder(spark, folder).read_json(_MODEL_FILE)
    if payload is None:
        raise FileNotFoundError(f"{folder} holds no secret model")
    if payload["features"] != _feature_count():
        raise ValueError(
            f"the model in {folder} was trained on other features; train it again"
        )
    depth = payload["forest"].pop("depth")
    forest = RandomForest(
        **{name: np.array(values) for name, values in payload["forest"].items()},
        depth=depth,
    )
    return SecretModel(forest, frozenset(payload["dictionary"]))


def with_secret_findings(
    docs: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_score: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Scan each full ``text`` for secrets and return all input columns, or only those in ``keep``, plus:

    * ``findings``: each candidate's ``kind``, ``start``, ``end``, model ``score`` and ``is_secret``;
    * ``redacted_text``: the text with each secret replaced by :data:`REDACTION`.

    ``path_column`` names the column that holds each text's source path; nulls are treated as an empty path. Null or
    empty texts have no findings and are returned unchanged. Rows are scored independently, and a candidate is a secret
    if its score is at least ``min_score``.
    """

    def scan_batch(texts: pa.Array, paths: pa.Array) -> list:
        findings = [[] for _ in range(len(texts))]
        redacted = texts.to_pylist()
        # Prefilter with Arrow's regex engine, which is many times faster than Python's.
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _ANY_CANDIDATE_PATTERN.pattern).fill_null(
                False
            )
        ):
            text, source_path = redacted[row].decode(errors="replace"), paths[
                row
            ].as_py().decode(errors="replace")
            findings[row] = _score_candidates(text, source_path, model, min_score)
            if offsets := [
                offset
                for _, start, end, _, is_secret in findings[row]
                if is_secret
                for offset in (start, end)
            ]:
                kept_spans = zip([0, *offsets[1::2]], [*offsets[::2], len(text)])
                redacted[row] = REDACTION.join(
                    text[start:end] for start, end in kept_spans
                ).encode()
        return [findings, redacted]

    schema = "findings array<struct<kind:string,start:int,end:int,score:double,is_secret:boolean>>"
    schema += ", redacted_text binary"
    scanned = extend(
        docs,
        [F.col("text").cast("binary"), utf8_bytes(path_column)],
        scan_batch,
        schema,
        keep,
    )
    return scanned.withColumn("redacted_text", F.col("redacted_text").cast("string"))


def _score_candidates(
    text: str, path: str, model: SecretModel, min_score: float
) -> list[tuple]:
    candidates = list(find_candidates(text))
    feature_rows = [
        features(
            candidate.value, candidate.before, candidate.after, path, model.dictionary
        )
        for candidate in candidates
    ]
    scores = (
        model.forest.probabilities(np.array(feature_rows, float)).tolist()
        if candidates
        else []
    )
    return [
        (candidate.kind, candidate.start, candidate.end, score, score >= min_score)
        for candidate, score in zip(candidates, scores)
    ]


def _feature_count() -> int:
    return len(features("value", "", "", "", frozenset()))


def _split_identifier(text: str) -> list[str]:
    return [part.lower() for part in _NAME_PART_PATTERN.findall(text)]


def _count_dictionary_letters(letters: str, dictionary: frozenset[str]) -> int:
    """Count the letters covered by dictionary words, using greedy longest-match from left to right."""
    position = covered = 0
    while position < len(letters):
        lengths = range(
            min(_LONGEST_WORD, len(letters) - position), _SHORTEST_WORD - 1, -1
        )
        match_length = next(
            (
                length
                for length in lengths
                if letters[position : position + length] in dictionary
            ),
            0,
        )
        covered, position = covered + match_length, position + max(match_length, 1)
    return covered
