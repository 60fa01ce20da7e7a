"""Utilities for running NumPy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.shipping import Batches, ship_library

# Intermediate arrays use roughly 30 times as much memory as the input text.
SLICE_BYTES = 2**19
BATCH_BYTES = 8 * SLICE_BYTES

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already sets a limit.

    By default a batch holds 10,000 full texts, which both the JVM and the Python worker buffer
    off-heap. Individual texts are never split, so results are unaffected.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def as_text(column: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    value = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(value.cast("string"), F.lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `func`, which returns one value per non-null input string, in an Arrow UDF."""
    ship_library()

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_by_bytes(texts, slice_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    text_udf = F.arrow_udf(apply_in_slices, return_type).asNondeterministic()
    return lambda column: text_udf(as_text(column))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = get_unused_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_by_bytes(values: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return slices covering about `target_bytes` each, without splitting individual values."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + 1
    split_indices = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_bytes)) + 1
    )
    return (
        slice(*bounds) for bounds in pairwise([0, *split_indices.tolist(), len(values)])
    )


def groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key in a sorted partition. Cheaper than a grouped map for tiny groups."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        key_arrays = (
            batch[key].flatten()
            if pa.types.is_struct(batch[key].type)
            else [batch[key]]
        )
        run_ends = {
            end
            for values in key_arrays
            for end in pc.run_end_encode(values).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            if buffer and buffer[0][key][0] != batch[key][start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
    if buffer:
        yield pa.concat_batches(buffer)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment between `offsets`, which must end at `len(values)`. Empty ones sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
