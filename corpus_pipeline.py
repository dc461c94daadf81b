"""Turn raw documents into training tokens: filter, deduplicate, redact, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, so extra columns pass through. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.llm import bpe, mixing, quality, secret_scan, simhash
from layerwatch.llm.columns import (
    stashed_column_names,
    stash_columns,
    restore_columns,
    word_count,
)
from layerwatch.llm.secret_examples import train_baseline_model
from layerwatch.llm.tables import read_corpus
from layerwatch.sources.storage import materialise, new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are null, empty or fail the quality rules.

    Duplicate rows count as one document and are kept or dropped together. A document exactly at a threshold is kept.
    """
    quality_df = quality.with_quality(_select_text_and_source(docs))
    return _replace_text(quality_df.filter("kept"), docs, F.col("clean_text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker. No rows are dropped; null and credential-free texts are unchanged."""
    scanned_df = secret_scan.with_secret_findings(
        _select_text_and_source(docs), train_baseline_model(docs)
    )
    return _replace_text(scanned_df, docs, F.col("redacted_text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target weight by word count.

    Duplicate rows each count towards their source's size. Rows with the same id get the same random draw, so they are
    sampled identically.
    """
    config = mixing.MixtureConfig()
    sizes_df = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mixing.apply_mix_plan(
        docs, mixing.build_mix_plan(sizes_df, config), config.budgets[0], config.seed
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language, source, ``token_ids`` and token count; a null text has no tokens.

    Duplicate rows are preserved. When BPE merges tie on rank, the leftmost is applied first.
    """
    encoded_df = bpe.with_token_ids(
        docs, bpe.Tokenizer.load(), keep=["doc_id", "lang", "source"]
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _select_text_and_source(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, text=F.col("text"), source=F.col("source"))


def _replace_text(result_df: DataFrame, docs: DataFrame, new_text: Column) -> DataFrame:
    """Restore the columns of ``docs`` with the new text, recomputing ``n_chars`` where the text changed."""
    stashed = dict(zip(docs.columns, stashed_column_names(docs)))
    n_chars = F.when(new_text != F.col("text"), F.length(new_text)).otherwise(
        F.col(stashed["n_chars"])
    )
    return restore_columns(
        result_df.withColumns({stashed["text"]: new_text, stashed["n_chars"]: n_chars}),
        docs,
    )
