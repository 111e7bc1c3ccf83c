"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """Whether a vector is neither null nor holds null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))), F.lit(False))


def most_components(vectors: DataFrame, vector: str) -> int:
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def as_matrix(column: pa.Array, components: int) -> np.ndarray:
    """One row for each vector, in double precision; short vectors end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(values) == len(column) * components:
        return values.reshape(len(column), components)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), components))
    matrix[np.arange(components) < sizes[:, None]] = values
    return matrix
