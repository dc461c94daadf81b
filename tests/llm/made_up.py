"""Small test corpora. All data is synthetic, including the deliberately malformed texts."""

import random

from pyspark.sql import functions as F

from layerwatch.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "\0\0\0",
    "a\xa0b c\x1fd\x85e",
    "叶轮 ÉÉ 😀\r\n\n12 ..",
]

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """anchor at bucket capture count data document draw epochs host key line measures node part paths period
rank removed root rule size spans start threshold version words _carried_0 _input_0 a.b c`d""".split()


def prose(seed, words=80, letters="etaoinshrdlu"):
    """Generate a text of random words. Texts with different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(words)
    )


def documents(spark, texts, ids=None, sources=None, langs=None):
    """Create a documents DataFrame. By default, IDs start at 0 and all rows share one source."""
    columns = [
        ids or range(len(texts)),
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
    ]
    rows = [
        (*row, row[1] and len(row[1]) or None) for row in zip(*columns, strict=True)
    ]
    return spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS`` that is not already present, with its name as its value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def assert_conflicting_columns_preserved(rows, *overwritten):
    """Assert that the conflicting columns keep their values, except those overwritten by the operator's output."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
    assert len(rows[0]) == len(rows[0].asDict())
