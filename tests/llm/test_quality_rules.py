"""Test quality metrics against a pure Python reference, and boilerplate line removal on hand-computed cases."""

import random

import pytest

from layerwatch.llm import quality
from layerwatch.llm.quality import METRIC_COLUMNS, QualityRules, with_quality
from tests.llm import made_up, naive


def collect_quality_results(docs_df, rules=QualityRules()):
    return sorted(with_quality(docs_df, rules).collect(), key=lambda row: row.doc_id)


@pytest.fixture(params=[quality.BROADCAST_SPELLINGS, 0], ids=["looked_up", "joined"])
def either_way(request, monkeypatch):
    """Run a test twice: with a broadcast boilerplate lookup, and with the join used above the broadcast threshold."""
    monkeypatch.setattr(quality, "BROADCAST_SPELLINGS", request.param)


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "A", "é😀", "#|", " ", " ", " ", "\n", "\t", "\r", "\xa0"]
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \n",
        made_up.prose(0, 60_000, "ab"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    rows = collect_quality_results(
        made_up.with_conflicting_columns(made_up.documents(spark, texts))
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == list(
        map(naive.measures, texts)
    )
    assert (rows[0].clean_text, rows[0].base_failed, rows[0].kept) == (
        None,
        True,
        False,
    )
    made_up.assert_conflicting_columns_preserved(rows)


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(word_count):
        return " ".join(f"w{i}" for i in range(word_count))

    texts = [
        make_text(49),
        make_text(50),
        f"{make_text(75)} {make_text(25)}",
        f"{make_text(74)} {make_text(25)}",
    ]
    rows = collect_quality_results(made_up.documents(spark, texts))
    assert [(row.base_failed, row.kept) for row in rows] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_removes_lines_above_per_host_document_frequency_threshold(spark, either_way):
    footers = [
        "Page 1 of 20",
        " PAGE  2 of 3\r",
        "page\t33 of 4",
        "Page 4 of 5",
        "Page 5 of 6",
        "Page 6 of 7",
    ]
    pages = [
        f"{footer}\n{made_up.prose(seed)}\n\n{footer}"
        for seed, footer in enumerate(footers)
    ]
    pages_by_host = {
        "six": pages,
        None: pages,
        "five": pages[:5],
        "copies": pages[:1] * 9,
    }
    texts, sources = zip(
        *((text, host) for host in pages_by_host for text in pages_by_host[host])
    )
    for row in collect_quality_results(
        made_up.documents(spark, texts, sources=sources)
    ):
        if row.source in ("six", None):
            assert (row.n_removed_lines, row.n_removed_words, row.clean_text) == (
                2,
                8,
                row.text.split("\n")[1] + "\n",
            )
        else:
            assert (row.n_removed_lines, row.n_removed_words, row.clean_text) == (
                0,
                0,
                row.text,
            )
        assert row.kept


def test_threshold_scales_with_host_size_and_mostly_boilerplate_documents_are_rejected(
    spark, either_way
):
    rare_line = made_up.prose("rare", 30)
    common_line = made_up.prose("common", 30)
    texts = [
        f"{common_line}\n{made_up.prose(seed, word_count)}"
        for seed, word_count in enumerate([29, 30, 31])
    ]
    texts += [f"{rare_line}\n{made_up.prose(seed, 25)}" for seed in (3, 4)] + list(
        map(made_up.prose, range(5, 10))
    )
    docs_df = made_up.documents(spark, [*texts, texts[0]], [*range(10), 0])
    rows = collect_quality_results(
        docs_df, QualityRules(min_line_documents=1, max_line_share=0.2)
    )
    assert [row.n_removed_words for row in rows] == [30] * 4 + [0] * 7
    assert [row.doc_id for row in rows if not row.kept] == [0, 0]


def test_broadcast_path_computes_metrics_once_without_shuffle(spark, capsys):
    docs_df = made_up.documents(
        spark, [f"Home\n{made_up.prose(seed)}" for seed in range(8)]
    )
    with_quality(docs_df).filter("kept").select("doc_id", "clean_text").explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and plan.count("sort_array") == 1
