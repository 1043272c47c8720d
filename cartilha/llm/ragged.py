"""Ragged arrays of small integers, stored as two flat arrays or one compressed binary value."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import zstandard

from cartilha.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists stored contiguously. All integers must be in ``[0, 2 ** 32)``."""

    sizes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_buffers(cls, buffers: list[bytes], dtype: type) -> "Ragged":
        """Build a ragged array with one list per buffer of raw ``dtype`` values."""
        sizes = (
            np.fromiter(map(len, buffers), np.int64, len(buffers))
            // np.dtype(dtype).itemsize
        )
        return cls(sizes, np.frombuffer(b"".join(buffers), dtype))

    @classmethod
    def unpack(cls, blobs: Iterable[bytes]) -> "Ragged":
        """Deserialize blobs produced by :meth:`pack` and concatenate their lists."""
        sizes = [np.zeros(0, np.int64)]
        values = [np.zeros(0, np.uint32)]
        for blob in blobs:
            byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
                4, -1
            )
            payload = np.stack(list(byte_planes), axis=1).view("<u4").ravel()
            sizes.append(payload[1 : 1 + payload[0]])
            values.append(payload[1 + payload[0] :])
        return cls(np.concatenate(sizes), np.concatenate(values))

    def pack(self) -> bytes:
        """Serialize and compress the lists, grouping bytes by significance to compress better."""
        parts = [[len(self.sizes)], self.sizes, self.values]
        payload = np.concatenate(parts, dtype="<u4", casting="unsafe")
        return zstandard.compress(
            np.ascontiguousarray(payload.view(np.uint8).reshape(-1, 4).T)
        )

    def byte_strings(self) -> list[bytes]:
        """Convert each list to bytes. All values must be below 256."""
        data = self.values.astype(np.uint8).tobytes()
        offsets = sizes_to_offsets(self.sizes).tolist()
        return [data[start:end] for start, end in zip(offsets, offsets[1:])]
