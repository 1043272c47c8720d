"""NumPy and Arrow helpers for vectorised batch processing."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size so that the derived arrays stay in the CPU cache.
CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_slices_by_size(
    sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows by size into balanced slices that exceed ``chunk_bytes`` by at most one row."""
    offsets = sizes_to_offsets(sizes + 1)
    chunk_ids = offsets[:-1] * (1 + offsets[-1] // chunk_bytes) // offsets[-1]
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a batch into slices of about ``chunk_bytes``, keeping each text intact."""
    return iter_slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def iter_text_chunks(
    batches: Iterator[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` from all batches, keeping each text intact."""
    for texts in batches:
        yield from (
            texts[row_slice] for row_slice in iter_chunk_slices(texts, chunk_bytes)
        )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since reused workers would otherwise retain it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
