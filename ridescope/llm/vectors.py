"""Embedding columns inside Arrow batches, and which of their vectors are whole."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridescope.llm.common import prepare

#: Integer components are kept within this bound, so that inner products stay exact in double precision.
LARGEST = 1 << 20


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding table of a data folder: vec_id, embedding, label."""
    return prepare(spark).read.parquet(f"{data_dir}/embeddings.parquet")


def whole(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def matrix(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """One row for each vector in double precision; shorter vectors are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(width, int(lengths.max(initial=0)))
    if len(flat) == len(lengths) * width:
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def whole_numbers(vectors: pa.ListArray, width: int = 0) -> np.ndarray:
    """The components as 256ths, rounded down."""
    return np.clip(np.floor(256 * matrix(vectors, width)), -LARGEST, LARGEST)
