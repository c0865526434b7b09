"""Positional string slicing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.text import character_at, every_nth_character
from tariffloom.sources.tables import SourceTables


def text_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's last, fourth and every second character, and its reversed text."""
    documents = SourceTables(spark, data_dir).read("documents")
    text = F.col("text")
    return documents.select(
        "doc_id",
        character_at(text, -1).alias("last_char"),
        character_at(text, 3).alias("fourth_char"),
        every_nth_character(text, 2).alias("every_second"),
        F.reverse(text).alias("reversed_text"),
    )
