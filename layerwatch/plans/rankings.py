"""Top-N rankings of points by deviation, per point list and per print."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwatch.functions.lines import display_line, rank_line
from layerwatch.functions.numbers import is_finite
from layerwatch.functions.points import rank_columns, build_padded_ranking
from layerwatch.operators.sites import explode_reported_points
from layerwatch.sources.tables import read_table


def rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list's top five points in wide format; -1 pads short lists and -2 marks malformed lists."""
    return _read_ranked_lists(spark, data_dir).select(
        "list_id", "seq_id", "print_id", "tile_id", *rank_columns(F.col("ranked"))
    )


def rank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each list's ranking as a two-decimal display line and a full-precision line for the rank channel."""
    ranked = F.col("ranked")
    line_cols = display_line(ranked).alias("display_line"), rank_line(ranked).alias(
        "channel_line"
    )
    return _read_ranked_lists(spark, data_dir).select("list_id", *line_cols)


def worst_points_per_print(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the top ``places`` locations per print by deviation, to prioritise inspection.

    Each task forwards only its local top N, so the final ranking costs no more for prints with many layers.
    """
    location_cols = ["layer", "tile_id", "x", "y"]
    points = explode_reported_points(read_table(spark, data_dir, "point_lists"))
    rank_window = Window.partitionBy("print_id").orderBy(
        F.desc("deviation"), *location_cols
    )
    return (
        points.filter(F.col("layer").isNotNull() & is_finite(F.col("deviation")))
        .groupBy("print_id", *location_cols)
        .agg(F.max("deviation").alias("deviation"))
        .select(
            "print_id",
            F.row_number().over(rank_window).alias("place_rank"),
            *location_cols,
            "deviation"
        )
        .filter(F.col("place_rank") <= places)
    )


def _read_ranked_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    point_lists = read_table(spark, data_dir, "point_lists").withColumnRenamed(
        "batch_id", "seq_id"
    )
    return point_lists.withColumn("ranked", build_padded_ranking(F.col("points")))
