"""Tests for language identification on synthetic languages and held-out documents."""

import random

import pytest

from layerwatch.llm import language, queries
from layerwatch.llm.tables import read_corpus
from tests.llm import made_up

ALPHABETS = {"aa": "etaoins", "bb": "etaoins", "cc": "叶轮のでは"}


def generate_text(lang, seed, num_words=60):
    return " ".join(
        random.Random(seed).choices(
            made_up.prose(lang, 150, ALPHABETS[lang]).split(), k=num_words
        )
    )


@pytest.fixture(scope="module")
def labelled(spark):
    langs = [*ALPHABETS] * 40 + ["aa"] * 200 + [None, "digits", "blank"]
    texts = [generate_text(lang, seed) for seed, lang in enumerate(langs[:-3])] + [
        "no label",
        "123",
        None,
    ]
    return made_up.with_conflicting_columns(
        made_up.documents(spark, texts, langs=langs)
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return language.learn_dictionaries(labelled, passages=20, passage_chars=200)


def test_dictionaries_are_bounded_and_deterministic(labelled, dictionaries):
    assert dictionaries.keys() == ALPHABETS.keys()
    assert all(
        2000 < len(sample.decode()) < 20 * 201 for sample in dictionaries.values()
    )
    assert (
        language.learn_dictionaries(
            labelled.repartition(5), passages=20, passage_chars=200
        )
        == dictionaries
    )
    with pytest.raises(ValueError):
        language.learn_dictionaries(labelled, max_languages=2)


def test_prediction_uses_full_text(spark, dictionaries):
    texts = [
        generate_text("aa", "new"),
        generate_text("bb", "new").upper() + "!!",
        generate_text("cc", "new"),
    ]
    texts.append(f"{generate_text('aa', 1, 30)} {generate_text('bb', 1, 300_000)}")
    rows = language.with_language(
        made_up.with_conflicting_columns(made_up.documents(spark, texts)), dictionaries
    ).collect()
    assert [row.best_language for row in rows] == ["aa", "bb", "cc", "bb"]
    assert all(
        row.language == row.best_language and 0.99 < row.score <= 1 for row in rows[:3]
    )
    made_up.assert_conflicting_columns_preserved(rows)


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    docs_df = made_up.documents(spark, [None, "", "12 + 3 ²", "q"])
    actual = language.with_language(docs_df, dictionaries, keep=[]).collect()
    assert actual == [("und", 0, 0, "und")] * 3 + [
        ("aa", 0, pytest.approx(1 / 3), "und")
    ]
    assert {
        row.best_language for row in language.with_language(docs_df, {}).collect()
    } == {"und"}


def test_accuracy_on_held_out_documents(spark, stored_tables):
    data_dir = stored_tables("sf0.01")
    rows = (
        queries.language_report(spark, data_dir)
        .join(read_corpus(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert (
        sum(row.lang_pred == row.lang for row in held_out) > 0.97 * len(held_out) > 100
    )
    assert all(row.lang_pred == row.lang for row in held_out if not row.rejected)


def test_batch_with_duplicate_rows_matches_per_text_compression(spark, dictionaries):
    texts = [
        f"{generate_text('aa', seed, seed)} {generate_text('bb', seed, 30 - seed)}"
        for seed in range(1, 30)
    ] * 2
    rows = language.with_language(
        made_up.documents(spark, texts, [1] * len(texts)), dictionaries
    ).collect()
    for text, row in zip(texts, rows, strict=True):
        sizes = [
            (*language._compressed_sizes([text.encode()], dictionaries[lang], 6), lang)
            for lang in dictionaries
        ]
        (best_size, best_lang), (runner_up_size, _), _ = sorted(sizes)
        assert (row.best_language, row.margin) == (
            best_lang,
            1 - best_size / runner_up_size,
        )
