"""Test SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerwatch.llm import simhash
from layerwatch.llm.covering import CoveringAnchors
from tests.llm import made_up, naive


def to_signed_int64(values):
    return np.array(list(values), np.uint64).view(np.int64)


@given(st.text("aAbÉé \t\n\x0b\xa0\x1f", max_size=30))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == naive.simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_probed_anchors_are_unique_and_cover_all_neighbours(distance):
    anchors = CoveringAnchors(distance)
    rng = random.Random(distance)
    bits = [1 << bit for bit in range(64)]
    flip_masks = to_signed_int64(
        sum(flipped_bits)
        for weight in range(distance + 1)
        for flipped_bits in combinations(bits, weight)
    )
    for fingerprint in to_signed_int64(
        [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    ):
        _, probed_anchors = anchors.around(np.array([fingerprint]))
        assert len(set(probed_anchors)) == len(probed_anchors) <= 16**distance
        assert set(anchors.home(fingerprint ^ flip_masks)) <= set(probed_anchors)


@pytest.mark.parametrize(
    ("distance", "residents"),
    [(2, simhash.MAX_ANCHOR_BUCKET_SIZE), (2, 2), (2, 0), (1, 1), (3, 2)],
)
def test_finds_each_near_duplicate_pair_once_regardless_of_bucket_splitting(
    spark, distance, residents
):
    rng, fingerprints = random.Random(1), set()
    for _ in range(8):
        current = rng.getrandbits(64)
        fingerprints |= {
            current := current
            ^ 1 << rng.randrange(64)
            ^ rng.randrange(2) << rng.randrange(64)
            for _ in range(60)
        }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in to_signed_int64(fingerprints).tolist()],
        "fingerprint long",
    )
    pairs = simhash.find_near_duplicate_pairs(df, distance, residents).collect()
    actual = sorted(
        tuple(sorted(fingerprint % 2**64 for fingerprint in row)) for row in pairs
    )
    assert actual == [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= distance
    ]


def test_finds_all_pairs_with_skewed_anchor_distribution(spark):
    random_bits = np.random.default_rng(0).random((30_000, 64)) < 0.13
    fingerprints = np.unique(np.packbits(random_bits, axis=1).view(np.int64))
    assert (
        np.unique_counts(CoveringAnchors(2).home(fingerprints)).counts.max()
        > len(fingerprints) / 3
    )
    pairs = simhash.find_near_duplicate_pairs(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    ).collect()
    expected = [
        (a, b)
        for a in fingerprints
        for b in fingerprints[np.bitwise_count((fingerprints ^ a).view(np.uint64)) <= 2]
        if a < b
    ]
    assert sorted(tuple(sorted(row)) for row in pairs) == expected


@pytest.fixture(scope="module")
def texts():
    words = made_up.prose(0, 400).split()
    revisions = []
    for step in range(60):
        words[step * 6] = "edited"
        revisions.append(" ".join(words))
    return [
        *made_up.EDGE_CASE_TEXTS,
        *random.Random(2).sample(revisions, 60),
        *[made_up.prose(1)] * 30,
        made_up.prose(2, 50_000),
    ]


def test_groups_are_connected_components_of_near_duplicate_pairs(spark, texts):
    fingerprints = [naive.simhash(text) for text in texts]
    root_by_doc = naive.find_connected_components(
        range(len(texts)),
        lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2,
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[root]).bit_count() > 2
        for doc_id, root in root_by_doc.items()
    )
    actual = simhash.find_near_duplicate_groups(
        made_up.documents(spark, texts)
    ).collect()
    expected = [
        (doc_id, fingerprint, root_by_doc[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c = map(made_up.prose, range(3))
    docs_df = made_up.documents(
        spark,
        [a, a.upper(), a, a, b, c, c, None, ""],
        [None, 9, 4, 4, 4, None, None, 7, 8],
    )
    rows = simhash.drop_near_duplicates(
        made_up.with_conflicting_columns(docs_df)
    ).collect()
    assert len(rows) == 4 and {(row.doc_id, row.text) for row in rows} == {
        (4, a),
        (4, b),
        (None, c),
        (7, None),
    }
    made_up.assert_conflicting_columns_preserved(rows)
