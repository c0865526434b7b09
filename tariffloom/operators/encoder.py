"""A linear autoencoder that projects vectors onto their principal axes (PCA).

PCA minimises squared reconstruction error among linear models and is fitted in a single pass.
Executor-side functions are nested so they are pickled by value and require only NumPy and Arrow.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffloom.sources.parquet_files import save_parquet
from tariffloom.sources.reports import create_report_df

_MODEL_SCHEMA = "mean array<double>, axes array<array<double>>"
_ENCODING_SCHEMA = "code array<double>, reconstruction array<double>, mse double"


@dataclass(frozen=True)
class LinearEncoder:
    """A PCA model: the training ``mean`` and orthonormal ``axes``, one row per latent dimension."""

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, input_dim: int, latent_dim: int
    ) -> "LinearEncoder":
        """Fit the model to a column of finite-valued vectors of length ``input_dim``."""
        moments = _compute_second_moments(df, column, input_dim)
        moments /= max(moments[0, 0], 1.0)
        mean = moments[0, 1:]
        _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
        return cls(mean, eigenvectors.T[::-1][:latent_dim])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearEncoder":
        """Load a model written by :meth:`save`."""
        mean, axes = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        return cls(np.array(mean), np.array(axes))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        model_rows = [(self.mean.tolist(), self.axes.tolist())]
        save_parquet(create_report_df(spark, model_rows, _MODEL_SCHEMA), path)

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace a vector column with its latent ``code``, ``reconstruction`` and ``mse``."""
        mean, axes = self.mean, self.axes

        def deterministic_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            # Sum term by term: BLAS may round identical rows differently depending on position.
            return sum(left[:, [k]] * right[k] for k in range(len(right)))

        def to_list_array(matrix: np.ndarray) -> pa.Array:
            offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, matrix.ravel())

        @F.arrow_udf(_ENCODING_SCHEMA)
        def encode_batch(batch: pa.Array) -> pa.Array:
            vectors = batch.flatten().to_numpy().reshape(-1, len(mean))
            codes = deterministic_matmul(vectors - mean, axes.T)
            reconstructed = deterministic_matmul(codes, axes) + mean
            mse = pa.array(((vectors - reconstructed) ** 2).mean(axis=1))
            return pa.StructArray.from_arrays(
                [to_list_array(codes), to_list_array(reconstructed), mse],
                ["code", "reconstruction", "mse"],
            )

        encoded = df.withColumn(
            column, encode_batch(F.col(column).cast("array<double>"))
        )
        return encoded.select("*", f"{column}.*").drop(column)


def _compute_second_moments(df: DataFrame, column: str, input_dim: int) -> np.ndarray:
    """Sum the outer products of [1, vector], giving the count, sums and cross products."""
    augmented_dim = input_dim + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((augmented_dim, augmented_dim))
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, input_dim)
            augmented = np.column_stack([np.ones(len(vectors)), vectors])
            total += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    vectors = df.select(F.col(column).cast("array<double>"))
    cells = vectors.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    ).groupBy("cell")
    moments = np.zeros((augmented_dim, augmented_dim))
    for cell, value in cells.sum("value").collect():
        moments.flat[cell] = value
    return moments
