"""Utilities for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    Each batch of texts is copied several times outside the JVM heap, where Spark cannot spill it.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused memory to the OS at the end of each task.

    Python workers are reused across tasks and would otherwise hold that memory in all later stages.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def iter_text_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield chunks of about `chunk_bytes` bytes to bound memory usage.

    Texts are never split, and nulls are treated as empty strings.
    """
    texts = texts.fill_null("")
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    for chunk_slice in find_equal_runs(chunk_ids):
        yield texts[chunk_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of Unicode code points."""
    return np.frombuffer(str(data.data, "utf-8").encode("utf-32-le"), "<u4")


def find_equal_runs(*columns: np.ndarray) -> list[slice]:
    """Return a slice for each maximal run of consecutive rows that are equal in all `columns`."""
    change_points = np.flatnonzero(
        np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )
    bounds = [0, *(change_points + 1).tolist(), len(columns[0])]
    return [
        slice(start, stop) for start, stop in zip(bounds, bounds[1:]) if stop > start
    ]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all rows with the same numeric `keys` are in the same batch."""
    carryover = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*carryover, batch])
        last_run = find_equal_runs(*(batch[key].to_numpy() for key in keys))[-1]
        carryover = [batch[last_run]]
        if last_run.start:
            yield batch[: last_run.start]
    yield from carryover
