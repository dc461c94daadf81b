"""Simple, unoptimized reference implementations of the corpus operators."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import tiktoken
import xxhash

from layerwatch.llm.bpe import SPLIT_PATTERN, VOCABULARY_FILE


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_periodic_runs(tokens, min_words=24, min_repeats=3):
    """Find periodic runs by comparing words at every lag, and report each run with its smallest period."""
    token_ids = np.unique(tokens, return_inverse=True)[1]
    periods = {}
    for lag in range(1, len(tokens) // min_repeats + 1):
        for match in re.finditer(
            b"\1{%d,}" % lag, (token_ids[:-lag] == token_ids[lag:]).tobytes()
        ):
            periods.setdefault((match.start(), match.end() + lag - match.start()), lag)
    runs = [
        (*span, lag)
        for span, lag in periods.items()
        if span[1] >= max(min_words, min_repeats * lag)
    ]
    return sorted(runs, key=lambda run: run[::2])


def run_audit(doc_id, tokens):
    runs = find_periodic_runs(np.array(tokens, object))
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    cleaned = " ".join(word for i, word in enumerate(tokens) if i not in dropped)
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256(runs_csv),
        sha256(cleaned),
    )


def conversations(rows):
    """Return the ordered ``(role, text)`` pairs of each conversation."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append(
            (math.inf if turn is None else turn, role or "", text or "")
        )
    return {
        conv_id: [turn[1:] for turn in sorted(turns[conv_id])]
        for conv_id in turns.keys() - {None}
    }


def audit_chat(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def hard_negatives(rows, anchor_ids, num_positives=5, num_negatives=3):
    """Mine hard-negative triplets from valid ``(id, vector, label)`` rows."""
    quantized = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in sorted(quantized.keys() & set(anchor_ids)):
        scores = {
            other: sum(a * b for a, b in zip(quantized[anchor], quantized[other]))
            for other in quantized
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        negatives = [other for other in ranked if labels[other] != labels[anchor]]
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :num_positives
        ]:
            score = scores[positive]
            hard = [
                other
                for other in negatives
                if 50 * score <= 100 * scores[other] <= 95 * score
            ][:num_negatives]
            triplets += [
                (anchor, positive, rank, other, score, scores[other])
                for rank, other in enumerate(hard, 1)
            ]
    return sorted(triplets)


def remove_repeated_substrings(texts, length):
    """Return the removed spans and remaining bytes of each text. Texts must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                removed_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [tokens[i : i + 3] for i in range(len(tokens) - 2)] or [tokens] * bool(
        tokens
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    component_ids = {}
    for root in sorted(nodes):
        queue = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        for node in queue:
            neighbors = [
                other
                for other in nodes
                if other not in component_ids and has_edge(node, other)
            ]
            component_ids.update(dict.fromkeys(neighbors, root))
            queue += neighbors
    return component_ids


def measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def remove_boilerplate(docs, rules):
    """For each ``(host, text)`` pair, yield the text without its host's frequent lines and whether to keep it."""

    def normalize(line):
        return re.sub("[0-9]+", "0", " ".join(words(line)).lower())

    distinct_docs = {(host, text) for host, text in docs if words(text)}
    doc_counts = Counter(host for host, _ in distinct_docs)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(map(normalize, text.split("\n"))) - {""}
    )
    for host, text in docs:
        threshold = max(
            min(rules.max_line_share * doc_counts[host], rules.max_line_documents),
            rules.min_line_documents,
        )
        cleaned = text and "\n".join(
            line
            for line in text.split("\n")
            if line_counts[host, normalize(line)] <= threshold
        )
        num_words, *_, num_repeated = measures(text)
        exceeds_removal_limit = (
            100 * (num_words - len(words(cleaned)))
            > rules.max_removed_percent * num_words
        )
        yield cleaned, num_words >= rules.min_words and 100 * num_repeated <= rules.max_repeat_percent * num_words and not exceeds_removal_limit


def compute_mixture_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped = sizes.keys() - capped
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | {source: max_epochs * sizes[source] for source in capped}
        capped |= over_cap


def nearest(vectors, query_ids, k):
    """Return the k nearest neighbors of each query as ``(id, cosine similarity)`` pairs."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms = np.linalg.norm(matrix, axis=1)
    neighbors = {}
    for query_id in query_ids:
        query = np.array(vectors[query_id], float)
        scores = (matrix * query).sum(axis=1) / (norms * np.linalg.norm(query))
        top_indices = np.lexsort((ids, -scores))[: k + 1]
        neighbors[query_id] = [
            (ids[i], scores[i]) for i in top_indices if ids[i] != query_id
        ][:k]
    return neighbors


def load_tiktoken_encoding(file_name=VOCABULARY_FILE):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as vocab_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
