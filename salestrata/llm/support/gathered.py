"""Small integer matrices stored as a flat array in a single Spark row."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, collect_list, flatten

from salestrata.llm.support import arrays


def collect_flat_array(*fields: Column | str, of: str = "int") -> Column:
    """Collect a group's rows into a flat array. Use only for groups bounded by document length."""
    return flatten(collect_list(array(*fields).cast(f"array<{of}>")))


def unpack_matrices(column: pa.ListArray, n_fields: int) -> Iterator[np.ndarray]:
    """Yield each flat array in the column as a matrix with one row per field."""
    values = column.values.to_numpy()
    for start, end in pairwise(column.offsets.to_numpy().tolist()):
        yield values[start:end].astype(np.int64, copy=False).reshape(-1, n_fields).T


def pack_matrices(matrices: list[np.ndarray]) -> pa.ListArray:
    """Flatten matrices into a list array. The inverse of `unpack_matrices`."""
    offsets = arrays.lengths_to_offsets([mat.size for mat in matrices]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([mat.T.ravel() for mat in matrices])
    )
