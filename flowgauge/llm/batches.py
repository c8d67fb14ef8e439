"""Helpers for applying Arrow kernels to a column in size-limited chunks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 << 20


def chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized value gets its own slice."""
    if len(values) <= 1 or values.nbytes <= max_bytes:
        yield values
    else:
        middle = len(values) // 2
        yield from chunks(values[:middle], max_bytes)
        yield from chunks(values[middle:], max_bytes)


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply ``kernel`` to ``values`` as an Arrow UDF that returns one ``return_type`` per row.

    Kernels need many times their input size in working memory, so batches are split into small
    chunks regardless of the session's Arrow batch size.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, chunks(batch))

    return arrow_udf(apply_in_chunks, return_type)(values)
