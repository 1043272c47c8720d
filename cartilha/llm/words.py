"""Vectorized word tokenization and hashing for text batches, with no per-word Python objects."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartilha.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    mix64,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch."""

    data: bytes  # concatenated UTF-8 bytes of all texts
    origins: (
        np.ndarray
    )  # start offset of each text in ``data``, plus the final end offset
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray  # exclusive end offset of each word in ``data``

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> "Words":
        """Split texts on ASCII separators. Null text has no words."""
        encoded = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data_buffer = encoded.buffers()
        offsets = np.frombuffer(offsets, np.int64)[encoded.offset :][: len(encoded) + 1]
        data = (
            data_buffer[offsets[0] : offsets[-1]].to_pybytes() if data_buffer else b""
        )
        text_offsets = offsets - offsets[0]

        is_word_byte = bytes(byte not in separators for byte in range(256))
        first, last = _find_runs(
            np.frombuffer(data.translate(is_word_byte), bool), text_offsets
        )
        return cls(data, text_offsets, first, last + 1)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.origins)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, words: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return np.searchsorted(self.bounds, words, side="right") - 1

    def spellings(self, words: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the selected words (all words by default)."""
        sizes = self.ends[words] - self.starts[words]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[words], sizes)
        ]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word ranges to start and end code point offsets within their texts."""
        continuation_idx = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 0b10
        )
        offsets = np.stack(
            [self.origins[self.text_of(first)], self.starts[first], self.ends[last]]
        )
        text_start, start, end = offsets - np.searchsorted(continuation_idx, offsets)
        return (start - text_start).astype(np.int32), (end - text_start).astype(
            np.int32
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits, eight bytes at a time. Hashes are stable across processes."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        sizes = self.ends - self.starts
        hashes = mix64(uint64_view[self.starts] & _BYTE_MASKS[np.minimum(sizes, 8)])

        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = long_words[sizes_to_group_ids(extra_blocks)]
        offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = uint64_view[self.starts[word_idx] + offsets]
        blocks &= _BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(blocks + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes + sizes.astype(np.uint64) * _HASH_MULTIPLIER

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last word index of each maximal run of True values within a text."""
        return _find_runs(mask, self.bounds)

    def texts_without(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the texts with disjoint word ranges and their trailing separators removed."""
        next_start = np.append(self.starts, len(self.data))[last + 1]
        start = self.starts[first]
        end = np.minimum(next_start, self.origins[self.text_of(last) + 1])
        keep_slices = map(slice, [0, *end.tolist()], [*start.tolist(), len(self.data)])
        offsets = (
            self.origins
            - sizes_to_offsets(end - start)[np.searchsorted(start, self.origins)]
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(b"".join(self.data[x] for x in keep_slices)),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(
            pa.string()
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


class RunHasher:
    """A polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, words: Words):
        powers = np.cumprod(np.full(len(words), _HASH_MULTIPLIER, np.uint64))
        self._sums = np.cumulative_sum(words.hashes() * powers, include_initial=True)
        self._inverse_powers = np.cumprod(
            np.full(len(words), _HASH_MULTIPLIER_INVERSE, np.uint64)
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit hash of each word range."""
        range_sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(range_sums * self._inverse_powers[starts])


def _find_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each maximal run of True, split at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[boundaries] = False
    return np.flatnonzero(mask & ~continues_run[:-1]), np.flatnonzero(
        mask & ~continues_run[1:]
    )
