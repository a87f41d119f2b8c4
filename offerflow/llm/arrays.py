"""Helpers for converting between Arrow batches and NumPy arrays in bounded-size chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_buffer().to_pybytes() if text.is_valid else b"" for text in texts)


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing malformed UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=is_null
    )


def to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width`` (default: the length of the longest list)."""
    lengths = list_lengths(lists)
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros(
        (len(lists), lengths.max(initial=0) if width is None else width), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
