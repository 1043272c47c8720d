"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and exact similarity.

The probability that two signatures match in a register equals the probability Jaccard similarity
of the two weighted sets. With uniform weights, this reduces to the standard Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartilha.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    mix64,
    concat_ranges,
)
from cartilha.llm.words import RunHasher, Words

_REGISTER_BITS = 20
_PRODUCT_COLUMNS = 512


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as sorted hashes with occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Shingles":
        """Build lowercase word n-grams. A non-empty text with too few words is a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        lengths = np.minimum(words.counts, shingle_size)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = RunHasher(words)(
            concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
        )
        bounds = sizes_to_offsets(counts)
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        first_idx = np.flatnonzero(is_first)
        return cls(
            hashes[first_idx[:-1]],
            np.diff(first_idx),
            np.searchsorted(first_idx, bounds),
        )

    def __getitem__(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        text_slice = slice(self.bounds[text], self.bounds[text + 1])
        return self.hashes[text_slice], self.weights[text_slice]

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return the hash of the earliest-arriving shingle for each text and register.

        Each shingle seeds a Poisson process with its weight as the rate, and each arrival is
        assigned to a random register. Sampling stops for a shingle once its arrival time exceeds
        the maximum across registers, so most shingles in a long text need only one draw.
        """
        min_times = np.full((len(self.bounds) - 1, num_registers), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        text_ids, hashes, weights = (
            sizes_to_group_ids(np.diff(self.bounds)),
            self.hashes,
            self.weights,
        )
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            draw_ids = (
                np.arange(num_draws, num_draws + 1 + num_draws // 3, dtype=np.uint64)
                + 1
            )
            random_bits = mix64(hashes + mix64(draw_ids)[:, None])
            uniform = ((random_bits >> _REGISTER_BITS) + 1) * 0.5 ** (
                64 - _REGISTER_BITS
            )
            raw_times = elapsed - np.log(uniform).cumsum(axis=0)
            register = (
                random_bits & (1 << _REGISTER_BITS) - 1
            ) * num_registers >> _REGISTER_BITS
            flat_idx = (text_ids * num_registers + register.view(np.int64)).ravel()
            times = raw_times / weights

            np.minimum.at(min_times.ravel(), flat_idx, times.ravel())
            min_idx = np.flatnonzero(times.ravel() == min_times.take(flat_idx))
            signatures.put(flat_idx[min_idx], hashes[min_idx % len(hashes)])

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_ids])
            text_ids, hashes, weights, elapsed = (
                x[active] for x in (text_ids, hashes, weights, raw_times[-1])
            )
            num_draws += len(draw_ids)
        return signatures

    def similarity_bounds(self) -> np.ndarray:
        """Return an upper bound on the similarity of each pair of texts.

        The bound treats all of a pair's shared shingles as a single shingle, so it is exact when
        no shingle repeats.
        """
        shared = self._shared_weights()
        totals = np.diff(sizes_to_offsets(self.weights)[self.bounds])
        with np.errstate(divide="ignore"):
            inverse_overlap = np.maximum(totals, 1)[:, None] / shared
        return 1 / (inverse_overlap + inverse_overlap.T - 1)

    def _shared_weights(self) -> np.ndarray:
        """Return a matrix of each text's total weight on the shingles shared with each other text.

        Shingles are ordered by the first text they occur in, so each block involves few texts.
        """
        text_ids = sizes_to_group_ids(np.diff(self.bounds))
        _, first_idx, inverse, doc_freq = np.unique_all(self.hashes)
        entries = np.flatnonzero(doc_freq[inverse] > 1)
        entries = entries[np.argsort(first_idx[inverse[entries]])]
        block, column = np.divmod(
            np.unique_inverse(first_idx[inverse[entries]])[1], _PRODUCT_COLUMNS
        )
        shared = np.zeros((len(self.bounds) - 1,) * 2)
        offsets = sizes_to_offsets(np.bincount(block))
        for block_slice in map(slice, offsets, offsets[1:]):
            block_text_ids, row = np.unique_inverse(text_ids[entries[block_slice]])
            weights = np.zeros((len(block_text_ids), _PRODUCT_COLUMNS))
            weights[row, column[block_slice]] = self.weights[entries[block_slice]]
            shared[np.ix_(block_text_ids, block_text_ids)] += (
                weights @ np.sign(weights).T
            )
        return shared


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Sum ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)`` over the shared shingles i.

    When sorted by ``x / y``, the ``y`` term is the maximum before i and the ``x`` term after it.
    """
    (left_hashes, left_weights), (right_hashes, right_weights) = left, right
    _, left_idx, right_idx = np.intersect1d(
        left_hashes, right_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(left_weights[left_idx] / right_weights[right_idx])
    x = left_weights[left_idx[order]]
    y = right_weights[right_idx[order]]
    x_suffix_sum = left_weights.sum() - x.cumsum()
    y_prefix_sum = right_weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())
