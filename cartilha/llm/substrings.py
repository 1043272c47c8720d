"""Exact substring deduplication across documents, using one FM-index per shard.

Searching every document in every shard would be quadratic in corpus size, so text is sharded by
content. A window's anchor (its minimizer) is the smallest hash among its word n-grams. Identical
windows have the same anchor, so each document is split into passages of consecutive windows that
share an anchor, and each passage is indexed and searched only in that anchor's shard. Passages
whose anchor occurs in no other document cannot match and are skipped. Duplicate passages are
indexed once.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    iter_chunk_slices,
    iter_text_chunks,
    concat_ranges,
    to_struct_array,
)
from cartilha.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_results,
    let,
    with_struct_fields,
)
from cartilha.llm.fm_index import FmIndex
from cartilha.llm.words import RunHasher, Words
from cartilha.operators.bounded import repartition_and_group
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.lookups import salted_join
from cartilha.session import get_shuffle_partitions
from cartilha.sources.scratch import IntermediateTables

WINDOW_WORDS = 50
SHARD_WORDS = 500_000

# Anchor lengths as fractions of a window. If a skewed anchor's distinct passages exceed one shard,
# they are split again using the next length. The last is the full window, which has no variants.
_ANCHOR_FRACTIONS = (0.3, 0.7, 1.0)
_SEGMENT_KEY = [*DOCUMENT_KEY_COLUMNS, "offset"]
_PASSAGE_KEY = ["anchor", "digest"]
_INTERVALS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and always compared exactly as they appear in the input.
    Adds the columns ``n_words``, ``n_removed``, ``removed`` (zero-based, half-open intervals of
    word indices) and ``kept_text``, which omits each removed word along with its trailing
    whitespace.

    Null text has no words and stays null. Repeats within a document are kept, and rows with the
    same id are not deduplicated against each other. Rows with a null id are excluded from matching
    and left intact. Texts are never truncated, and empty input produces empty output.
    ``shard_words`` controls memory use per task and does not affect the result.
    """
    intermediates = IntermediateTables(docs.sparkSession)
    passages = _find_shared_passages(docs, window, shard_words, intermediates)
    doc_id_aggs = [
        F.min("doc_id").alias("first_doc"),
        F.max("doc_id").alias("last_doc"),
    ]
    distinct_df, metrics = intermediates.store_observing(
        passages.groupBy(*_PASSAGE_KEY, "words", "text").agg(*doc_id_aggs),
        words=F.sum("words"),
    )
    num_shards = max(
        (metrics["words"] or 0) // shard_words + 1,
        get_shuffle_partitions(docs.sparkSession),
    )
    shards = repartition_and_group(
        distinct_df.withColumn("shard", F.pmod("anchor", F.lit(num_shards))), "shard"
    )
    match_schema = f"anchor long, digest binary, first_doc long, first {_INTERVALS_SCHEMA}, later {_INTERVALS_SCHEMA}"
    matches = intermediates.store(
        shards.applyInArrow(lambda shard: _search(shard, window), match_schema)
    )
    intermediates.free(distinct_df)

    match_intervals = F.when(
        F.col("doc_id") == F.col("first_doc"), F.col("first")
    ).otherwise(F.col("later"))
    doc_offsets = [
        (F.col("offset") + F.col(field)).alias(field) for field in ("start", "end")
    ]
    duplicates = (
        salted_join(
            passages.select(*_SEGMENT_KEY, *_PASSAGE_KEY),
            matches,
            _PASSAGE_KEY,
            "inner",
        )
        .select(*_SEGMENT_KEY, F.inline(match_intervals))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct(*doc_offsets)))
    )
    joined_df, intervals = join_document_results(docs, duplicates)
    return with_struct_fields(joined_df, _make_removal_udf()("text", intervals)).drop(
        intervals
    )


def _find_shared_passages(
    docs: DataFrame, window: int, shard_words: int, intermediates: IntermediateTables
) -> DataFrame:
    """Find passages whose anchor occurs in multiple documents, re-splitting skewed anchors."""
    segments = docs.filter(F.isnotnull("doc_id")).select(*document_key(), "text")
    segments = segments.withColumn("offset", F.lit(0))
    result_dfs = []
    for fraction in _ANCHOR_FRACTIONS:
        anchor_udf = _make_anchor_udf(window, math.ceil(fraction * window))
        runs = intermediates.store(
            segments.select(*_SEGMENT_KEY, F.inline(anchor_udf("text")))
        )
        shared_runs = intermediates.store(
            _find_shared_runs(runs, shard_words if fraction < 1 else math.inf)
        )
        intermediates.free(runs)
        split_df = segments.join(shared_runs, _SEGMENT_KEY).select(
            *DOCUMENT_KEY_COLUMNS, F.inline(_extract_passages())
        )
        split_df = split_df.withColumn("digest", F.unhex(F.sha2("text", 256)))
        passages, metrics = intermediates.store_observing(
            split_df, crowded=F.count_if("crowded")
        )
        intermediates.free(shared_runs)
        result_dfs.append(passages.filter(~F.col("crowded")))
        if not metrics["crowded"]:
            break
        segments = passages.filter("crowded").select(*_SEGMENT_KEY, "text")
    return union_by_name(result_dfs)


def _make_anchor_udf(window: int, anchor_words: int):
    """Build a UDF that splits a text into runs of consecutive windows with the same anchor."""

    def compute_runs(texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        hasher = RunHasher(words)
        starts = words.window_starts(window)
        width = anchor_words
        min_hashes = hasher(np.arange(len(words) - width + 1), width)
        while width < window:
            shift = min(width - anchor_words + 1, window - width)
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            width = width + shift

        anchors = min_hashes[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            np.diff(words.text_of(starts)) > 0
        )
        # Periodic text has the same anchor throughout, so also cap each run at `window` windows.
        first_idx = np.flatnonzero(
            concat_ranges(0, np.diff(np.flatnonzero(is_boundary))) % window == 0
        )
        start = starts[first_idx]
        length = np.diff(first_idx, append=len(starts)) + window - 1
        runs = to_struct_array(
            start=(start - words.bounds[words.text_of(start)]).astype(np.int32),
            words=length.astype(np.int32),
            anchor=anchors[first_idx].view(np.int64),
            variant=hasher(start, length).astype(np.int32),
        )
        return to_list_array(runs, np.diff(np.searchsorted(start, words.bounds)))

    @F.arrow_udf("array<struct<start: int, words: int, anchor: long, variant: int>>")
    def anchor_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute_runs, iter_text_chunks(batches))

    return anchor_udf


def _find_shared_runs(runs: DataFrame, skew_threshold_words: float) -> DataFrame:
    """For each text segment, collect the runs whose anchor occurs in multiple documents."""
    doc_id_aggs = [
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
    ]
    anchors = (
        runs.withColumns({"first_doc": F.col("doc_id"), "last_doc": F.col("doc_id")})
        .groupBy("anchor", "variant", "words")
        .agg(*doc_id_aggs)
        .groupBy("anchor")
        .agg(*doc_id_aggs, (F.sum("words") > skew_threshold_words).alias("crowded"))
        .filter(F.col("first_doc") < F.col("last_doc"))
        .select("anchor", "crowded")
    )
    run = F.struct("start", "words", "anchor", "crowded")
    shared_runs = salted_join(runs, anchors, ["anchor"], "inner")
    return shared_runs.groupBy(*_SEGMENT_KEY).agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )


def _extract_passages() -> Column:
    """Extract a passage for each of a segment's ``runs``, joining words with single spaces."""

    def build_passage(words: Column, run: Column) -> Column:
        text = F.concat_ws(" ", F.slice(words, run["start"] + 1, run["words"]))
        return run.withField("offset", F.col("offset") + run["start"]).withField(
            "text", text
        )

    words = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    return let(
        words,
        lambda tokens: F.transform("runs", lambda run: build_passage(tokens, run)),
    )


def _search(shard: pa.Table, window: int) -> pa.Table:
    """Index a shard's passages and find matches of at least ``window`` words in earlier documents.

    Each passage is queried once for its first document and once for all later ones. The last
    document's matches apply to every later one, since the whole passage already occurs earlier.
    """
    passage_words = pc.split_pattern(shard["text"].combine_chunks(), " ")
    symbols = passage_words.flatten().dictionary_encode().indices.to_numpy() + 1
    lengths = passage_words.value_lengths().to_numpy()
    _, doc_ranks = np.unique(
        [shard["first_doc"], shard["last_doc"]], return_inverse=True
    )
    index = FmIndex(symbols, lengths, doc_ranks[0])

    query_lens = np.append(lengths, lengths * (doc_ranks[1] > doc_ranks[0]))
    queries = symbols[
        concat_ranges(np.tile(sizes_to_offsets(lengths)[:-1], 2), query_lens)
    ]
    match_lens = index.matching_statistics(queries, query_lens, doc_ranks.ravel())
    start = concat_ranges(0, query_lens)
    # A match that is a suffix of the previous match is redundant.
    match_idx = np.flatnonzero(
        (match_lens >= window) & ((start == 0) | (np.roll(match_lens, 1) <= match_lens))
    )
    start, end = np.array(
        [start[match_idx], start[match_idx] + match_lens[match_idx]], np.int32
    )
    matches_per_query = np.diff(
        np.searchsorted(match_idx, sizes_to_offsets(query_lens))
    )
    intervals = to_list_array(to_struct_array(start=start, end=end), matches_per_query)
    match_columns = {"first": intervals[: len(shard)], "later": intervals[len(shard) :]}
    return pa.table(
        {name: shard[name] for name in (*_PASSAGE_KEY, "first_doc")} | match_columns
    )


def _make_removal_udf():
    """Build a UDF that removes possibly overlapping word intervals from a text."""

    @F.arrow_udf(
        f"n_words long, n_removed long, removed {_INTERVALS_SCHEMA}, kept_text string"
    )
    def removal_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, intervals in batches:
            yield from (
                _remove_intervals(texts[chunk], intervals[chunk])
                for chunk in iter_chunk_slices(texts)
            )

    return removal_udf


def _remove_intervals(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    words = Words.of(texts)
    bounds = words.bounds
    flat_intervals = intervals.flatten()
    base_offsets = np.repeat(bounds[:-1], intervals.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(
            base_offsets + flat_intervals.field(field).to_numpy(),
            minlength=len(words) + 1,
        )
        for field in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    first, last = words.runs(is_removed)
    text_ids = words.text_of(first)
    start, end = np.array(
        [first - bounds[text_ids], last + 1 - bounds[text_ids]], np.int32
    )
    return to_struct_array(
        n_words=words.counts,
        n_removed=np.diff(sizes_to_offsets(is_removed)[bounds]),
        removed=to_list_array(
            to_struct_array(start=start, end=end),
            np.bincount(text_ids, minlength=len(texts)),
        ),
        kept_text=pc.if_else(texts.is_valid(), words.texts_without(first, last), None),
    )
