"""Load a byte-level BPE vocabulary and encode individual words with it."""

import base64
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

from cartilha.errors import CartilhaError, SizeLimitError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 32 << 20

# GPT-2 pre-tokenization: contractions, and runs of letters, digits, punctuation or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also the token ids), and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(
        cls, filename: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ):
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``.

        Only the driver needs the file. Its size is limited because the vocabulary is broadcast.
        """
        if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
            raise CartilhaError(
                f"name the folder of {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = Path(directory, filename)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise SizeLimitError(f"{path} has more than {MAX_FILE_BYTES} bytes")
        fields = path.read_bytes().split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise CartilhaError(f"{path} does not have a token for every single byte")
        return cls(ranks, pattern)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by repeatedly merging the adjacent pair with the lowest rank.

    Ties go to the leftmost pair. A heap of candidate merges keeps this fast for long words.
    """
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Tokens are indexed by start offset. An end of 0 marks a token merged into its left neighbour.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    merge_heap = [pair for pair in pairs if pair[0] is not None]
    heapify(merge_heap)
    while merge_heap:
        _, start, end = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start > 0 and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heappush(merge_heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends[:size]) if end]
