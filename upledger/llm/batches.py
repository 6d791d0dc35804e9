"""Process Arrow string and binary arrays in Python, in slices of bounded byte size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 4 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def map_slices(
    column: Column, kernel_factory: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel to a string or binary column, creating it once per non-empty task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            for row_slice in iter_slices(unpack_binary_array(batch)[0]):
                yield kernel(batch[row_slice])

    return arrow_udf(apply, result_type)(column)


def iter_slices(offsets: np.ndarray, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices spanning at most ``max_size``; an oversized value gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and concatenated bytes of a string or binary array."""
    is_large_type = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def pack_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )
