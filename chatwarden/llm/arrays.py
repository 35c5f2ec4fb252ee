"""Helpers for ragged data stored in flat NumPy arrays, one contiguous run of values per row."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_strings(values: pa.Array) -> np.ndarray:
    """Convert a string or binary column to an array of `bytes`, filling nulls with empty bytes."""
    return values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def strings(values: pa.Array) -> list[str]:
    """Decode a string column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [value.decode(errors="replace") for value in byte_strings(values)]


def run_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_run(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each value within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each run, returning 0 for empty runs."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, run_offsets(lengths)[:-1][non_empty], dtype=np.float64
    )
    return sums


def binary_runs(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each run."""
    offsets = run_offsets(lengths) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Build a binary column from the bytes of each matrix row."""
    return binary_runs(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_binary(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Concatenate the bytes of a binary column into one flat array of `dtype`."""
    return np.frombuffer(b"".join(byte_strings(column)), dtype)


def positions_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sqrt_bucket_frequencies(
    buckets: np.ndarray, lengths: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return the square roots of the relative bucket frequencies of each run.

    Each row is a unit vector, or all zeros for an empty run.
    """
    flat_indices = np.repeat(np.arange(len(lengths)) * n_buckets, lengths) + buckets
    counts = np.bincount(flat_indices, minlength=len(lengths) * n_buckets).reshape(
        -1, n_buckets
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])
