"""Benchmark decontamination for training documents.

The benchmark's word n-grams (windows) are hashed into an index that is broadcast to the executors.
Documents are scanned without a shuffle, and each hash match is verified word by word.
"""

from collections.abc import Iterator
from dataclasses import replace
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.errors import SizeLimitError
from cartilha.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    iter_text_chunks,
    concat_ranges,
    to_struct_array,
)
from cartilha.llm.columns import replace_spans, unused_column_name, with_struct_fields
from cartilha.llm.words import RunHasher, Words

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
MAX_BENCHMARK_BYTES = 32 << 20

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ITEM_OVERHEAD_BYTES = 32
_CONTAMINATION_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "spans array<struct<start: int, end: int>>, contaminated boolean"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``item_id`` and ``text`` rows.

    Matching ignores ASCII case and punctuation. A window is ``window_size`` consecutive words of
    a benchmark item, or the whole item if it is shorter. A document word is a hit if it falls
    within any occurrence of a window. Adds the columns ``n_words``, ``n_hit``, ``item_ids``
    (sorted, distinct strings), ``spans`` (runs of hits, as code point offsets) and
    ``contaminated`` (at least one hit, and a hit ratio of at least ``threshold``).

    Null and empty texts in either input have no words, and an empty benchmark matches nothing.
    Items with a null id produce hits but are omitted from ``item_ids``. Duplicate rows get the
    same result, and texts are never truncated. A benchmark larger than ``max_benchmark_bytes``
    raises ``SizeLimitError``.
    """
    return with_struct_fields(
        docs,
        _make_contamination_udf(benchmark, window_size, threshold, max_benchmark_bytes)(
            "text"
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    cut_spans: bool = False,
    window_size: int = WINDOW_WORDS,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, keeping the input columns.

    If ``cut_spans`` is set, also remove the matched spans from the remaining documents.
    """
    scan_udf = _make_contamination_udf(
        benchmark, window_size, threshold, max_benchmark_bytes
    )
    temp_col = unused_column_name(docs)
    scan_result = F.col(temp_col)
    clean_docs = docs.withColumn(temp_col, F.explode(F.array(scan_udf("text")))).filter(
        ~scan_result["contaminated"]
    )
    if cut_spans:
        clean_text = replace_spans(
            F.col("text"), scan_result["spans"], lambda _: F.lit("")
        )
        clean_docs = clean_docs.withColumn("text", clean_text)
    return clean_docs.drop(temp_col)


def _make_contamination_udf(
    benchmark: DataFrame, window_size: int, threshold: Fraction, max_bytes: int
):
    """Broadcast the benchmark index and return a UDF that scans texts for contamination."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    row_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    if (size := items.agg(F.sum(row_bytes)).first()[0] or 0) > max_bytes:
        raise SizeLimitError(
            f"the benchmark has {size} bytes; at most {max_bytes} are broadcast"
        )
    broadcast_index = benchmark.sparkSession.sparkContext.broadcast(
        _index(items.toArrow(), window_size)
    )

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _compute_contamination(
                _normalise_words(texts), broadcast_index.value, threshold
            )
            for texts in iter_text_chunks(batches)
        )

    return scan


def _normalise_words(texts: pa.Array) -> Words:
    words = Words.of(texts, _SEPARATORS)
    return replace(words, data=words.data.lower())


def _index(items: pa.Table, window_size: int) -> SimpleNamespace:
    """Build the benchmark index: vocabulary, item ids and one window index per window length."""
    words = _normalise_words(items["text"].combine_chunks())
    encoded = words.spellings().dictionary_encode()
    codes = encoded.indices.to_numpy()
    hasher = RunHasher(words)
    starts_by_length = {
        length: words.bounds[:-1][words.counts == length]
        for length in range(1, window_size)
    }
    starts_by_length[window_size] = words.window_starts(window_size)
    window_indexes = [
        _build_window_index(
            codes[starts[:, None] + np.arange(length)],
            hasher(starts, length),
            words.text_of(starts),
        )
        for length, starts in starts_by_length.items()
        if len(starts)
    ]
    item_ids = items["item_id"].combine_chunks()
    return SimpleNamespace(
        vocabulary=encoded.dictionary, item_ids=item_ids, sets=window_indexes
    )


def _build_window_index(
    codes: np.ndarray, hashes: np.ndarray, items: np.ndarray
) -> SimpleNamespace:
    """Sort windows of one length by hash, deduplicate them and map each to its benchmark items.

    ``occupied`` is a bitmap of hash prefixes that rejects most non-matches in a single lookup.
    """
    order = np.argsort(hashes)
    codes, hashes = codes[order], hashes[order]
    group_starts = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]).any(axis=1)])
    prefix_bits = len(group_starts).bit_length() + 4
    occupied = np.zeros(1 << prefix_bits, bool)
    occupied[hashes >> (64 - prefix_bits)] = True
    return SimpleNamespace(
        occupied=occupied,
        shift=64 - prefix_bits,
        hashes=hashes[group_starts],
        codes=codes[group_starts],
        items=items[order],
        item_bounds=np.r_[group_starts, len(order)],
    )


def _find_window_matches(
    words: Words, hasher: RunHasher, window_index: SimpleNamespace, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word offset and window id of each verified match, ordered by offset."""
    length = window_index.codes.shape[1]
    starts = words.window_starts(length)
    hashes = hasher(starts, length)
    candidates = np.flatnonzero(
        window_index.occupied[(hashes >> window_index.shift).view(np.int64)]
    )
    lower_bounds = np.searchsorted(window_index.hashes, hashes[candidates])
    match_counts = (
        np.searchsorted(window_index.hashes, hashes[candidates], side="right")
        - lower_bounds
    )
    match_starts = np.repeat(starts[candidates], match_counts)
    window_ids = concat_ranges(lower_bounds, match_counts)
    for offset in range(length):
        is_equal = pc.equal(
            words.spellings(match_starts + offset),
            vocabulary.take(window_index.codes[window_ids, offset]),
        )
        verified = is_equal.to_numpy(zero_copy_only=False)
        match_starts = match_starts[verified]
        window_ids = window_ids[verified]
    return match_starts, window_ids


def _compute_contamination(
    words: Words, index: SimpleNamespace, threshold: Fraction
) -> pa.StructArray:
    n_words, bounds = words.counts, words.bounds
    hasher = RunHasher(words)
    hit_mask = np.zeros(len(words), bool)
    item_ids = [set() for _ in n_words]
    for window_index in index.sets:
        match_starts, window_ids = _find_window_matches(
            words, hasher, window_index, index.vocabulary
        )
        hit_mask[match_starts[:, None] + np.arange(window_index.codes.shape[1])] = True
        match_bounds = np.searchsorted(match_starts, bounds)
        for doc_idx in np.flatnonzero(np.diff(match_bounds)):
            doc_window_ids = np.unique(
                window_ids[match_bounds[doc_idx] : match_bounds[doc_idx + 1]]
            )
            start = window_index.item_bounds[doc_window_ids]
            end = window_index.item_bounds[doc_window_ids + 1]
            items = np.unique(window_index.items[concat_ranges(start, end - start)])
            item_ids[doc_idx].update(index.item_ids.take(items).drop_null().to_pylist())

    n_hit = np.diff(sizes_to_offsets(hit_mask)[bounds])
    return to_struct_array(
        n_words=n_words,
        n_hit=n_hit,
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
        spans=_find_hit_spans(words, hit_mask),
        contaminated=(n_hit > 0)
        & (n_hit * threshold.denominator >= n_words * threshold.numerator),
    )


def _find_hit_spans(words: Words, hit_mask: np.ndarray) -> pa.ListArray:
    """Return the start and end code point offsets of each run of matched words, per text."""
    first_word, last_word = words.runs(hit_mask)
    start, end = words.code_points(first_word, last_word)
    return to_list_array(
        to_struct_array(start=start, end=end),
        np.diff(np.searchsorted(first_word, words.bounds)),
    )
