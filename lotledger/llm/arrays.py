"""NumPy helpers for ragged arrays, stored as flattened lists."""

import numpy as np
import numpy.typing as npt
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard odd multiplier for bit mixing (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its own list."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def update_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix 64-bit values into running hashes, in place."""
    hashes ^= values
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    return hashes


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each list as one binary value to avoid per-element processing in Spark."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.tobytes())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike) -> np.ndarray:
    """Deserialise binary values into one flat array, skipping nulls."""
    return np.frombuffer(b"".join(packed.drop_null().to_pylist()), dtype)


def to_list_array(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. ``row_indices`` must be in ascending order."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
