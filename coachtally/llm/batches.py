"""Helpers for running vectorized code on Arrow batches with bounded memory per task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from coachtally.llm.arrays import lengths_to_offsets, run_bounds, run_starts
from coachtally.operators.columns import quoted

SLICE_SIZE = 1 << 20


def add_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str] | None = None,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Append columns computed from one string, binary or array column, without a shuffle.

    Args:
        compute: Called on slices of about `slice_size` bytes or elements. Rows are never split.
        schema: DDL schema of the new columns, which replace input columns of the same name.
        keep: Input columns to pass through; defaults to all. Spark cannot prune columns through
            `mapInArrow`, so listing them avoids serializing unused text columns.
    """
    new_schema = StructType.fromDDL(schema)
    requested = df.columns if keep is None else keep
    passthrough = [name for name in requested if name.lower() not in new_schema.names]
    # Use positional names internally because mapInArrow cannot handle names containing dots.
    names = [f"c{position}" for position in range(len(passthrough) + len(new_schema))]
    input_df = df.select(*map(quoted, passthrough), input_column).toDF(
        *names[: len(passthrough) + 1]
    )
    fields = [*input_df.schema.fields[:-1], *new_schema.fields]
    output_schema = StructType(
        [StructField(name, field.dataType) for name, field in zip(names, fields)]
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, names[len(passthrough)], slice_size):
            *passthrough_arrays, values = batch.columns
            yield pa.record_batch([*passthrough_arrays, *compute(values)], names)

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough, *new_schema.names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `size` bytes or elements of `column`."""
    for batch in batches:
        offsets = lengths_to_offsets(get_value_lengths(batch[column]))[:-1]
        for start, end in pairwise(run_bounds(run_starts(offsets // size))):
            yield batch.slice(start, end - start)


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric key to about `rows` rows, without splitting a key group."""
    buffered: list[pa.RecordBatch] = []
    buffered_rows, last_key = 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_starts(keys))[int(keys[0] == last_key) :]
        offset = 0
        while (
            split_index := np.searchsorted(starts, offset + rows - buffered_rows)
        ) < len(starts):
            yield pa.concat_batches(
                [*buffered, batch.slice(offset, starts[split_index] - offset)]
            )
            buffered = []
            buffered_rows = 0
            offset = starts[split_index]
        buffered.append(batch.slice(offset))
        buffered_rows = buffered_rows + len(batch) - offset
        last_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def get_value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a null-free string array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(lengths, values: pa.Array) -> pa.ListArray:
    """Build a list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
