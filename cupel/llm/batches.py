"""Helpers for passing rows to Python in bounded batches and indexing segments of flat arrays."""

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Intermediate arrays are many times larger than the text, and are fastest when they fit in cache.
CHUNK_BYTES = 512 * 1024

_RECORDS_PER_BATCH = 128


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split all entries into consecutive slices, each within `max_size` or holding one entry."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for each `i`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in chunks of about `chunk_bytes`. Nulls become empty strings."""
    texts = texts.fill_null("")
    for chunk_slice in bounded_slices(pc.binary_length(texts).to_numpy(), chunk_bytes):
        yield texts[chunk_slice]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies `func` chunk by chunk, producing one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Mark as nondeterministic so the optimizer won't copy the call into every filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def map_records(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through the generator function `func`."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(record for batch in batches for record in batch.to_pylist())
        for records in batched(results, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(records), arrow_schema)

    return df.mapInArrow(process_partition, schema)
