"""Helpers for converting between DataFrames, Arrow record batches and NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wordahead.runtime import distribute_package

MAX_BATCH_ELEMENTS = 1 << 20


def list_lengths(list_array: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return list_array.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_list_array(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)


def batch_slices(rows: int, num_columns: int, at_least: int = 1) -> list[slice]:
    """Return row slices that limit memory use, with a batch size of at least ``at_least``."""
    batch_size = max(MAX_BATCH_ELEMENTS // num_columns, at_least)
    return [slice(start, start + batch_size) for start in range(0, rows, batch_size)]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. Zero rows stay zero."""
    # Scale by the largest absolute value first to avoid overflow or underflow when squaring.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def extend_schema(
    rows: DataFrame, passthrough_cols: Sequence[str], added_ddl: str
) -> StructType:
    """Return a schema of ``passthrough_cols`` from ``rows`` followed by the ``added_ddl`` fields."""
    return StructType(
        [rows.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(added_ddl).fields
    )


def derive_columns(
    rows: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray]],
    added_ddl: str,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Append the columns ``compute_fn`` returns for each Arrow batch, omitting ``dropped``."""
    distribute_package(rows.sparkSession)
    passthrough_cols = [name for name in rows.columns if name not in dropped]
    schema = extend_schema(rows, passthrough_cols, added_ddl)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch[name] for name in passthrough_cols] + list(
                    compute_fn(batch)
                )
                yield pa.record_batch(columns, names=schema.names)

    return rows.mapInArrow(append_columns, schema)
