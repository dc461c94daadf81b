"""Reports that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwatch.llm import (
    bpe,
    extraction,
    language,
    mixing,
    neighbours,
    quality,
    repeats,
    secret_scan,
    simhash,
)
from layerwatch.llm.columns import word_count
from layerwatch.llm.secret_examples import train_baseline_model
from layerwatch.llm.tables import read_corpus
from layerwatch.sources.storage import materialise


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's candidate secrets, how many the classifier confirms, and a hash of the redacted text."""
    docs = read_corpus(spark, data_dir, "documents")
    return secret_scan.with_secret_findings(
        docs, train_baseline_model(docs), keep=["doc_id"]
    ).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding["is_secret"]))
        .cast("long")
        .alias("n_secrets"),
        "findings",
        F.sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by deduplicating spans of 100+ bytes, keeping the first occurrence."""
    deduped_df = repeats.remove_repeats(
        read_corpus(spark, data_dir, "documents"), keep=["doc_id"]
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (F.length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the lowest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five nearest neighbours of each embedding whose id is a multiple of 50, excluding itself."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, boilerplate counts and filter result, using ``source`` as the host."""
    quality_df = quality.with_quality(read_corpus(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id",
        *quality.METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    texts_df = extraction.with_main_text(
        pages, extraction.learn_content_paths(pages), keep=["page_id", "url"]
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, with the size and target of its source."""
    docs = read_corpus(spark, data_dir, "documents")
    sizes_df = materialise(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mix_df = mixing.with_copy_counts(sizes_df, mixing.build_mix_plan(sizes_df))
    return mix_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's BPE token count, with hashes of the token ids and the decoded text."""
    docs = read_corpus(spark, data_dir, "documents")
    return bpe.with_token_ids(
        docs, bpe.Tokenizer.load(), keep=["doc_id"], round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language and whether the prediction is ``rejected`` for a low margin.

    One document in five is held out from training, so the report can also be used to evaluate the model.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    dictionaries = language.learn_dictionaries(docs.filter(~F.col("held_out")))
    return language.with_language(
        docs, dictionaries, keep=["doc_id", "held_out"]
    ).select(
        "doc_id",
        "held_out",
        F.col("best_language").alias("lang_pred"),
        "score",
        "margin",
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )
