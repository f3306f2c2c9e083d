"""Running NumPy code over Arrow batches in Spark tasks, a bounded amount at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import distribute_package

Batches = Iterable[pa.RecordBatch]
Columns = Iterator[Sequence]


def map_batches(
    rows: DataFrame, task: Callable[..., Columns], schema: str, **arguments: object
) -> DataFrame:
    """Call ``task(batches, **arguments)`` on each partition. It yields tuples of columns, in schema order."""
    distribute_package(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Batches) -> Batches:
        for columns in task(batches, **arguments):
            yield pa.record_batch(list(columns), schema=fields)

    run.__name__ = task.__name__.lstrip("_")
    return rows.mapInArrow(run, schema)


def rebatch_by_bytes(batches: Batches, column: str, target_bytes: int) -> Batches:
    """The same rows in batches that hold about ``target_bytes`` of a text or binary column."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        _, firsts = np.unique(
            (lengths.cumsum() - lengths) // target_bytes, return_index=True
        )
        for low, high in pairwise([*firsts, len(batch)]):
            yield batch.slice(low, high - low)


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Batches:
    """Rows that are sorted by ``key``, in batches of about ``target_rows`` that never divide a key."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        starts = run_starts(held[key].to_numpy())
        cuts = starts[run_starts(starts // target_rows)]
        for low, high in pairwise(cuts):
            yield held.slice(low, high - low)
        held = held.slice(cuts[-1]) if len(cuts) else None
    if held is not None:
        yield held


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the equally long arrays differs from the position before, and 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + length)``, one after another."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (lengths.cumsum() - lengths), lengths
    )


def argsort_rows(rows: np.ndarray) -> np.ndarray:
    """The stable order of a contiguous matrix's rows, compared as strings of bytes."""
    keys = pa.Array.from_buffers(
        pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(rows)]
    )
    return pc.array_sort_indices(keys).to_numpy().view(np.int64)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary array without a copy, and the ``len(values) + 1`` borders of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    borders = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[borders[0] : borders[-1]],
        borders - borders[0],
    )


def binary_array(content: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The stretches of ``content`` between consecutive ``borders`` as binary values, without a copy."""
    buffers = [
        None,
        pa.py_buffer(borders.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, buffers)
