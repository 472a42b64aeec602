"""Helpers for tasks that work on Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than their input text, so this bounds task memory.
SLICE_BYTES = 2 << 20

_OUTPUT_BATCH_ROWS = 50_000


def map_texts(
    df: DataFrame, func: Callable[[str | None], Iterable[Sequence]], result_ddl: str
) -> DataFrame:
    """Flat-map `func` over `text`, replacing that column with the columns in `result_ddl`.

    Each output row keeps the other columns of its input row.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = to_arrow_schema(result_schema).types
    schema = StructType(
        [*(field for field in df.schema if field.name != "text"), *result_schema]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts, other_columns = (
                enumerate(batch["text"].to_pylist()),
                batch.drop_columns("text").columns,
            )
            output_rows = (
                (row_index, *row) for row_index, text in texts for row in func(text)
            )
            while chunk := list(islice(output_rows, _OUTPUT_BATCH_ROWS)):
                row_indices, *columns = zip(*chunk)
                passthrough = [
                    column.take(list(row_indices)) for column in other_columns
                ]
                yield pa.record_batch(
                    [*passthrough, *map(pa.array, columns, arrow_types)], schema.names
                )

    return df.mapInArrow(map_batches, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of text in `column`."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(row_bytes, dtype=np.int64) // target_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        # Arrow's memory pool would otherwise retain freed memory, even while the worker is idle.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array with one row per input array. Requires at least one array."""
    offsets = lengths_to_offsets([len(row) for row in rows])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), np.concatenate(rows))
