"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from layerwatch.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

LABELLED_EMBEDDINGS_SCHEMA = f"{SCHEMAS['embeddings']}, label int"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table from ``data_dir``, including its ``label`` column."""
    return spark.read.schema(LABELLED_EMBEDDINGS_SCHEMA).parquet(
        table_path(data_dir, "embeddings")
    )
