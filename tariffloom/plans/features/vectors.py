"""Jobs that scale, reshape, split and encode embedding vectors."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.functions.vectors import divide, is_finite, reshape_to_matrix
from tariffloom.operators.encoder import LinearEncoder
from tariffloom.operators.ordering import add_row_numbers
from tariffloom.sources.parquet_files import save_parquet
from tariffloom.sources.tables import SourceTables
from tariffloom.sources.workspace import create_scratch_folder

logger = logging.getLogger(__name__)

GRID_SIDE = 8
VECTOR_LENGTH = GRID_SIDE * GRID_SIDE
TRAINING_PERCENT = 90


def vector_scale(
    spark: SparkSession, data_dir: str, *, divisor: float = 255.0
) -> DataFrame:
    """Divide every element by ``divisor``. The default normalises byte values to [0, 1]."""
    scaled = divide(F.col("embedding"), divisor).alias("scaled")
    return _read_vectors(spark, data_dir).select("vec_id", scaled)


def vector_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each vector into a square matrix for viewing as an image, and flatten it back.

    Both columns are null if the vector's length is not 64.
    """
    grid = reshape_to_matrix(F.col("embedding"), GRID_SIDE, GRID_SIDE).alias("grid")
    return (
        _read_vectors(spark, data_dir)
        .select("vec_id", grid)
        .withColumn("flat", F.flatten("grid"))
    )


def vector_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers ordered by vector ID and hold out the last 10% for validation."""
    numbered, row_count = add_row_numbers(
        _read_vectors(spark, data_dir).select("vec_id"), "vec_id"
    )
    return numbered.withColumn("split_name", _assign_split(row_count))


def vector_encoder(
    spark: SparkSession,
    data_dir: str,
    *,
    code_length: int = 16,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a linear encoder on the training split and measure reconstruction error on both splits.

    Saves the ``model``, the ``encoded`` vectors and their ``mean_error`` per split.
    """
    output_dir = output_dir or create_scratch_folder(spark, "vector-encoder")
    valid_vectors = _read_vectors(spark, data_dir).where(
        is_finite(F.col("embedding"), VECTOR_LENGTH)
    )
    numbered, row_count = add_row_numbers(valid_vectors, "vec_id")
    vectors = numbered.select(
        "vec_id", _assign_split(row_count).alias("split_name"), "embedding"
    )

    train_vectors = vectors.where("split_name = 'train'")
    model_path = f"{output_dir}/model"
    LinearEncoder.fit(train_vectors, "embedding", VECTOR_LENGTH, code_length).save(
        spark, model_path
    )
    encoder = LinearEncoder.load(spark, model_path)
    encoded = save_parquet(
        encoder.encode(vectors, "embedding"), f"{output_dir}/encoded"
    )

    mse_by_split = encoded.groupBy("split_name").agg(F.avg("mse").alias("mse"))
    for split_name, mse in save_parquet(
        mse_by_split, f"{output_dir}/mean_error"
    ).collect():
        logger.info("Mean squared error on the %s vectors: %.6g", split_name, mse)
    return encoded


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        SourceTables(spark, data_dir).read("embeddings").select("vec_id", "embedding")
    )


def _assign_split(row_count: int) -> Column:
    is_training = F.col("row_no") <= row_count * TRAINING_PERCENT // 100
    return F.when(is_training, "train").otherwise("validation")
