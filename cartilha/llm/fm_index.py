"""Compressed FM-index over one shard of passages (Ferragina and Manzini, 2005).

The Burrows-Wheeler transform is stored in a wavelet tree balanced by symbol frequency.
Matching statistics follow Ohlebusch et al. (2010): a match is extended to the left by backward
search, and truncated from the right when extension fails. The search is vectorised across queries.
"""

import numpy as np

from cartilha.llm.arrays import sizes_to_offsets, concat_ranges

_SEPARATOR = 0


class WaveletTree:
    """Wavelet tree for rank queries, using space close to the entropy of the sequence.

    Each node splits its alphabet into halves of similar total frequency, so frequent symbols have
    shallow leaves. All node bit vectors share one packed array. Symbols are numbered from 0, and
    the alphabet must have at least two.
    """

    _LEAF = -1

    def __init__(self, symbols: np.ndarray):
        cum_counts = sizes_to_offsets(np.bincount(symbols))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits = []
        sizes = []
        splits = []
        children = []
        n_nodes = 0
        while len(low):
            median = np.searchsorted(
                cum_counts, (cum_counts[low] + cum_counts[high]) // 2
            )
            splits.append(np.clip(median, low + 1, high - 1))
            sizes.append(cum_counts[high] - cum_counts[low])
            bits.append(symbols >= np.repeat(splits[-1], sizes[-1]))
            n_nodes += len(low)

            # The next level stores all left children, then all right children, excluding leaves.
            low = np.append(low, splits[-1])
            high = np.append(splits[-1], high)
            is_internal = high - low > 1
            children.append(
                np.where(
                    is_internal, n_nodes + is_internal.cumsum() - 1, self._LEAF
                ).reshape(2, -1)
            )
            symbols = symbols[np.argsort(bits[-1], kind="stable")]
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]

        packed = np.packbits(np.concatenate(bits), bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before_word = sizes_to_offsets(np.bitwise_count(self._words))
        self._splits = np.concatenate(splits)
        self._children = np.hstack(children).T.ravel()
        self._starts = sizes_to_offsets(np.concatenate(sizes))
        self._ones_before_node = self._ones_before(self._starts)

    def ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        counts = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_ids):
            is_right = symbols >= self._splits[node]
            ones = (
                self._ones_before(self._starts[node] + positions)
                - self._ones_before_node[node]
            )
            positions = np.where(is_right, ones, positions - ones)
            node = self._children[2 * node + is_right]
            if (done := node == self._LEAF).any():
                counts[:, query_ids[done]] = positions[:, done]
                active = np.flatnonzero(~done)
                query_ids = query_ids[active]
                symbols = symbols[active]
                node = node[active]
                positions = positions.take(active, axis=1)
        return counts

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        ones_in_word = np.bitwise_count(self._words.take(word_idx) & low_mask)
        return self._ones_before_word.take(word_idx) + ones_in_word


class MinimumTree:
    """Min segment tree for next-smaller-value queries over non-negative integers."""

    def __init__(self, values: np.ndarray):
        self._leaves = 1 << len(values).bit_length()
        padding = (0, self._leaves - len(values))
        levels = [np.pad(values.astype(np.int32), padding, constant_values=-1)]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._minima = np.concatenate([levels[-1], *reversed(levels)])

    def next_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the first index >= each start with a value below its bound, or ``len(values)``."""
        node = starts + self._leaves
        active = np.flatnonzero(self._minima[node] >= bounds)
        while len(active):
            next_node = node[active] + 1
            node[active] = next_node // (next_node & -next_node)
            active = active[self._minima[node[active]] >= bounds[active]]
        active = np.flatnonzero(node < self._leaves)
        while len(active):
            left = 2 * node[active]
            node[active] = left + (self._minima[left] >= bounds[active])
            active = active[node[active] < self._leaves]
        return node - self._leaves


class FmIndex:
    """FM-index over concatenated passages. Symbols start at 1 and passage owner ids at 0."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        text = np.full(len(symbols) + len(lengths), _SEPARATOR, np.int32)
        text[concat_ranges(sizes_to_offsets(lengths + 1)[:-1], lengths)] = symbols
        # Give each separator a unique sort key so that comparisons stop at passage boundaries.
        sort_keys = np.where(
            text == _SEPARATOR, -np.arange(len(text), dtype=np.int32), text
        )
        suffixes = _build_suffix_array(sort_keys)

        self._rows = len(text)
        self._first_rows = sizes_to_offsets(np.bincount(text))
        self._preceding = WaveletTree(text[suffixes - 1])
        self._owners = MinimumTree(np.repeat(owners, lengths + 1)[suffixes])
        self._shared = _build_lcp_array(sort_keys, suffixes)
        self._shared_downwards = MinimumTree(self._shared)
        self._shared_upwards = MinimumTree(self._shared[::-1])

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, owner_limits: np.ndarray
    ) -> np.ndarray:
        """Return the longest match length starting at each position of the concatenated queries.

        A query only matches passages whose owner id is less than its entry in ``owner_limits``.
        Symbols must belong to the index's alphabet.
        """
        statistics = np.zeros(len(symbols), np.int64)
        bounds = sizes_to_offsets(lengths)
        # Symbols from ``cursor`` on are consumed. ``rows`` is the match's suffix array interval.
        starts = bounds[:-1]
        cursor = bounds[1:].copy()
        match_len = np.zeros(len(lengths), np.int64)
        rows = np.stack([np.zeros_like(cursor), np.full_like(cursor, self._rows)])
        while len(active := np.flatnonzero(cursor > starts)):
            starts = starts[active]
            cursor = cursor[active]
            match_len = match_len[active]
            owner_limits = owner_limits[active]
            rows = rows.take(active, axis=1)
            symbol = symbols[cursor - 1]

            extended_rows = self._first_rows[symbol] + self._preceding.ranks(
                symbol, rows
            )
            can_extend = (
                self._owners.next_below(extended_rows[0], owner_limits)
                < extended_rows[1]
            )
            can_advance = can_extend | (match_len == 0)
            rows = np.where(can_extend, extended_rows, rows)
            match_len = match_len + can_extend
            cursor = cursor - can_advance
            statistics[cursor[can_extend]] = match_len[can_extend]
            rows[:, ~can_advance], match_len[~can_advance] = self._shortened(
                *rows[:, ~can_advance]
            )
        return statistics

    def _shortened(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and the length of its common prefix."""
        length = np.maximum(self._shared[low], self._shared[high])
        low = self._rows - self._shared_upwards.next_below(self._rows - low, length)
        high = self._shared_downwards.next_below(high, length)
        return np.clip([low, high], 0, self._rows), length


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each round."""
    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    keys = text
    prefix_len = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_boundary = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_len]
        prefix_len *= 2
    return suffixes


def _build_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, with 0 at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    rows = np.arange(1, len(text))
    prev_pos = suffixes[:-1]
    curr_pos = suffixes[1:]
    while len(matching := np.flatnonzero(text[prev_pos] == text[curr_pos])):
        rows = rows[matching]
        prev_pos = prev_pos[matching] + 1
        curr_pos = curr_pos[matching] + 1
        lcp[rows] += 1
    return lcp
