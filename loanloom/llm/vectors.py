"""Embeddings as rows of ``id`` and ``vector``, and as matrices inside a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, when

from loanloom.llm.rows import column, deduplicate_by_id


def prepare_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, **others: Column
) -> DataFrame:
    """One row per id, with a ``vector`` that is null if it is empty, zero or not finite throughout."""
    vector = column(vector_column)
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    usable = when(is_finite & exists(vector, lambda x: x != 0), vector)
    rows = embeddings.select(
        column(id_column).cast("long").alias("id"),
        usable.alias("vector"),
        *(value.alias(name) for name, value in others.items()),
    )
    return deduplicate_by_id(rows, "id", "vector", *others)


def vectors_to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, at least one of them, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, without overflow. A row of zeros stays as it is."""
    largest = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
