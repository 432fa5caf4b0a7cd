"""Vectors of real numbers as vectors of whole numbers, which score and average exactly."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.workers import written

#: Squared lengths below this keep every inner product and squared distance within a long.
_MOST_SQUARED = 2.0**60


def integer_vectors(vectors: DataFrame, scale: int, **columns: Column | str) -> DataFrame:
    """Rows with `columns` and `values`: each component of `embedding`, times `scale`, rounded down.

    Leaves out vectors that are null or empty, hold a null or non-finite component, have
    another length than most, or are so long that their squared length does not fit a long.
    The rows are written to the shared folder, numbered by a column `row` of their own.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (x > float("-inf")) & (x < float("inf")))
    squared = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    named = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    rows = vectors.where(finite & (F.size("embedding") > 0)).select(*named, whole.alias("values")).where(squared < _MOST_SQUARED)
    length = rows.agg(F.mode(F.size("values"), True)).first()[0] or 0
    return written(rows.where(F.size("values") == length).withColumn("row", F.monotonically_increasing_id()), "integer-vectors")


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as a matrix, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), -1)
