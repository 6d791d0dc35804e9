"""Binary files that tasks read and write, on a shared file system that PyArrow can reach."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Hadoop's names for file systems that PyArrow knows under another.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(location: str) -> pa.NativeFile:
    system, path = FileSystem.from_uri(arrow_uri(location))
    return system.open_input_file(path)


def read_ids(
    file: pa.NativeFile, id_type: np.dtype, first: int, count: int
) -> np.ndarray:
    """``count`` ids of a flat file, from number ``first`` on. A file that ends early raises."""
    data = file.read_at(count * id_type.itemsize, first * id_type.itemsize)
    return np.frombuffer(data, id_type, count)


@contextmanager
def publish_file(location: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is whole.

    Each attempt of a task has a hidden file of its own, so a lost or repeated one does no harm.
    """
    system, path = FileSystem.from_uri(arrow_uri(location))
    pending = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    with system.open_output_stream(pending, compression=None) as file:
        yield file
    system.move(pending, path)


def arrow_uri(location: str) -> str:
    """PyArrow's URI for a qualified Hadoop path, which escapes nothing."""
    scheme, colon, rest = location.partition(":")
    return quote(ARROW_SCHEMES.get(scheme, scheme) + colon + rest, safe=":/@")
