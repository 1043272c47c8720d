"""Line-level fuzzy deduplication using an exact set-similarity join.

Lines are self-joined on their prefix tokens. The filters in :mod:`cartilha.llm.line_signatures`
run inside the join tasks, and the remaining candidate pairs are verified against the actual tokens.
Only built-in column functions are used.

Identical lines are tokenized only once. Lines that share a hot prefix token are first compared with
the earliest such line, and lines removed by that pass are never paired with each other. All other
prefix tokens are shuffled once, and both sides of the join reuse that shuffle.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_results,
    let,
    with_struct_fields,
)
from cartilha.llm.line_signatures import (
    HOT_TOKEN_THRESHOLD,
    SIGNATURE_COLUMNS,
    Threshold,
    has_tokens,
    is_common,
    compute_rarity_levels,
    token_hashes,
    token_set,
    with_signatures,
)
from cartilha.operators.cleaning import union_by_name
from cartilha.operators.lookups import Lookup, salted_join
from cartilha.operators.sieve import split_by_bloom_filter, sift_repeats
from cartilha.session import default_settings, get_shuffle_partitions
from cartilha.sources.scratch import IntermediateTables

THRESHOLD = 0.8

_LINE_KEY = [*DOCUMENT_KEY_COLUMNS, "number"]
# Hash arrays are fastest to write as plain repeated values. Their cardinality is too high for
# dictionary encoding, and no step uses their statistics for data skipping.
_PLAIN_PARQUET_CONF = {
    "spark.sql.parquet.writeLegacyFormat": "true",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
_MAX_SIZE = (1 << 31) - 1


def remove_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove lines whose Jaccard similarity to an earlier line is at least ``threshold``.

    Text is split on line feeds, and a line's tokens are its distinct lowercase, whitespace-separated
    words. Lines are ordered by ``doc_id`` and then line number, and a removed line still counts as
    an earlier line. Adds the columns ``n_lines``, ``removed_lines`` (zero-based line numbers) and
    ``kept_text``, which is empty if all lines are removed.

    Blank lines are kept. Null text has no lines and stays null. Duplicate rows each get the result
    a single row would, and different texts with the same id are ordered by hash. Rows with a null
    id are excluded from matching and keep their full text. Long lines are never truncated, and
    empty input produces empty output.
    """
    joined, kept_col = join_document_results(
        docs, _find_kept_lines(docs, Threshold.of(threshold))
    )
    return with_struct_fields(joined, _build_dedup_result(F.col(kept_col))).drop(
        kept_col
    )


def drop_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace ``text`` with the text kept by :func:`remove_similar_lines`, adding no columns.

    Documents that had tokens but have none left after deduplication are dropped.
    """
    joined, kept_col = join_document_results(
        docs, _find_kept_lines(docs, Threshold.of(threshold))
    )
    is_eligible = (
        F.isnotnull("doc_id") & F.isnotnull("text") & has_tokens(F.col("text"))
    )
    kept_text = _build_dedup_result(F.col(kept_col))["kept_text"]
    return (
        joined.filter(F.isnotnull(kept_col) | ~is_eligible)
        .withColumn("text", kept_text)
        .drop(kept_col)
    )


def _find_kept_lines(docs: DataFrame, threshold: Threshold) -> DataFrame:
    """Return the non-duplicate line numbers per document, omitting documents that have none."""
    texts = docs.filter(F.isnotnull("doc_id")).select(*document_key(), "text")
    with default_settings(docs.sparkSession, _PLAIN_PARQUET_CONF):
        steps = IntermediateTables(docs.sparkSession)
        return _deduplicate_lines(
            _build_line_signatures(texts, threshold, steps), texts, threshold, steps
        )


def _build_line_signatures(
    texts: DataFrame, threshold: Threshold, steps: IntermediateTables
) -> DataFrame:
    """Materialize the earliest line key, prefix and signature of each distinct non-blank line."""
    hashed = steps.store(_first_occurrences(texts))
    non_blank = hashed.filter(F.size("hashes") > 0)
    lines = steps.store(
        with_signatures(non_blank, compute_rarity_levels(hashed), threshold)
    )
    steps.free(hashed)
    return lines


def _deduplicate_lines(
    lines: DataFrame, texts: DataFrame, threshold: Threshold, steps: IntermediateTables
) -> DataFrame:
    """Self-join the line signatures and materialize the kept line numbers per document."""
    common_entries = _explode_prefixes(lines, threshold).filter("common")
    hot_tokens = steps.store(_find_hot_tokens(common_entries))
    hot_lookup = Lookup.measured(hot_tokens)
    hot_entries = steps.store(
        hot_lookup.join_to(common_entries, ["token"], "left_semi")
    )
    initial_pairs = _pair_with_earliest(hot_entries, threshold, steps)
    initial_duplicates = _find_duplicate_lines(initial_pairs, texts, threshold, steps)
    duplicate_lookup = Lookup.measured(
        initial_duplicates.withColumn("settled", F.lit(True))
    )

    def flag_duplicates(df: DataFrame) -> DataFrame:
        return duplicate_lookup.join_to(df, _LINE_KEY).fillna({"settled": False})

    rare_entries = hot_lookup.join_to(
        _explode_prefixes(flag_duplicates(lines), threshold), ["token"], "left_anti"
    )
    candidate_dfs = [
        _join_hot_tokens(flag_duplicates(hot_entries), threshold),
        _join_rare_tokens(rare_entries, threshold),
    ]
    pairs = steps.store(union_by_name(candidate_dfs).distinct())
    remaining_duplicates = _find_duplicate_lines(pairs, texts, threshold, steps)

    by_document = steps.store(
        _remaining_line_numbers(
            lines.select(_LINE_KEY), initial_duplicates.union(remaining_duplicates)
        )
    )
    steps.free(
        lines,
        hot_tokens,
        hot_entries,
        initial_pairs,
        initial_duplicates,
        pairs,
        remaining_duplicates,
    )
    return by_document.hint("shuffle_hash")


def _remaining_line_numbers(line_keys: DataFrame, removed: DataFrame) -> DataFrame:
    """Collect the line numbers not in ``removed`` per document, omitting documents with none."""
    combined = union_by_name(
        [line_keys, removed.withColumnRenamed("number", "removed")]
    )
    kept_numbers = F.array_except(
        F.collect_list("number"), F.collect_list("removed")
    ).alias("kept")
    # A document's lines are scattered across partitions, so map-side aggregation saves nothing.
    return (
        combined.repartition(*DOCUMENT_KEY_COLUMNS)
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(kept_numbers)
        .filter(F.size("kept") > 0)
    )


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _first_occurrences(texts: DataFrame) -> DataFrame:
    """Return the earliest line key and the token ``hashes`` of each distinct line."""
    lines = texts.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(_split_lines(F.col("text"))).alias("number", "line"),
    )
    # min over a struct would make Spark sort all lines before and after the shuffle. Each min_by
    # buffers its own copy of the wide sort key. doc_id leads that key, so a plain min is enough.
    by_line = lines.withColumn("order", _line_sort_key()).groupBy("line")
    earliest = by_line.agg(
        F.min("doc_id").alias("doc_id"),
        F.min_by(_pack_ints(F.col("text_hash"), F.col("number")), "order").alias(
            "within"
        ),
    )
    text_hash, line_number = (part.cast("int") for part in _unpack_ints("within"))
    hashes = token_hashes(F.col("line"))
    return earliest.select("doc_id", text_hash, line_number, hashes).toDF(
        *_LINE_KEY, "hashes"
    )


def _line_sort_key() -> Column:
    """Encode the line key as one order-preserving decimal. Its 127 bits fit in 38 digits."""
    low_bits = F.shiftleft(F.col("text_hash").cast("long"), 31) + F.col("number")
    return F.col("doc_id").cast("decimal(19,0)") * Decimal(1 << 63) + low_bits


def _explode_prefixes(lines: DataFrame, threshold: Threshold) -> DataFrame:
    """Return one row per line and prefix ``token``, with the tokens ``before`` and ``after`` it.

    Line sizes are grouped into power-of-two bands, and a pair is joined in its larger line's band.
    The band is mixed into the ``token`` join key, so lines of very different sizes never match. A
    line is replicated to a higher band only for the tokens that can produce a match there.
    """
    key = F.col("key")
    position = F.col("position")
    size = F.col("size")
    max_match_size = F.greatest(size, threshold.largest_partner(size, F.lit(0)))
    bands = F.sequence(_size_band(size), _size_band(max_match_size))
    band_min_size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("band"))
    max_position = F.when(
        size < band_min_size, size - threshold.overlap(size, band_min_size)
    ).otherwise(size)
    banded = lines.withColumn("band", F.explode(bands)).withColumn(
        "reach", max_position
    )
    entries = banded.select("*", F.posexplode("prefix").alias("position", "key"))
    return entries.filter(position <= F.col("reach")).select(
        *lines.drop("prefix").columns,
        position,
        is_common(key).alias("common"),
        _token_join_key(key).bitwiseXOR(F.col("band")).alias("token"),
        _token_join_key(F.get("prefix", position - 1)).alias("before"),
        _token_join_key(F.get("prefix", position + 1)).alias("after"),
    )


def _size_band(size: Column) -> Column:
    """Return the band of a line size, ``floor(log2(size))``."""
    return F.octet_length(F.bin(size)) - 1


def _in_short_prefix(threshold: Threshold) -> Column:
    return F.col("position") < threshold.short_prefix_length(F.col("size"))


def _token_join_key(key: Column) -> Column:
    """Build a 31-bit join key from a token key's common flag and 30 bits of its hash.

    Only these bits determine the join and its buckets, so a collision cannot drop a pair.
    """
    hash_bits = F.shiftright(key, 24).bitwiseAND((1 << 30) - 1)
    return F.shiftleft(is_common(key).cast("long"), 30).bitwiseOR(hash_bits)


def _pack_ints(high: Column, low: Column) -> Column:
    """Pack two 32-bit integers into a long, preserving sort order. ``low`` must be non-negative."""
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(low.cast("long"))


def _unpack_ints(name: str) -> tuple[Column, Column]:
    return F.shiftright(name, 32), F.col(name).bitwiseAND((1 << 32) - 1)


def _find_hot_tokens(common_entries: DataFrame) -> DataFrame:
    """Return each ``token`` that occurs in at least ``HOT_TOKEN_THRESHOLD`` prefix entries.

    A frequency level can only show that a token is not hot. Hash slots saturate as the corpus grows
    until every token looks common, so potentially hot tokens are counted exactly.
    """
    token_counts = common_entries.groupBy("token").count()
    return token_counts.filter(F.col("count") >= HOT_TOKEN_THRESHOLD).select("token")


def _select_candidate_pairs(joined: DataFrame, is_candidate: Column) -> DataFrame:
    """Select candidate pairs from joined lines as ``later`` and ``earlier`` line keys.

    Uses a generator because a filter would be pushed into the join. The join would then read every
    column of every pair, including the many pairs that its own condition rejects.
    """
    line_key = F.struct(_LINE_KEY)
    other_key = F.struct([F.col(f"other_{name}").alias(name) for name in _LINE_KEY])
    pair = F.struct(
        F.greatest(line_key, other_key).alias("later"),
        F.least(line_key, other_key).alias("earlier"),
    )
    return joined.select(F.inline(F.when(is_candidate, F.array(pair))))


def _is_later() -> Column:
    """Check whether a line sorts after the ``other_`` line, without building a struct per pair."""
    is_later = F.lit(False)
    for name in reversed(_LINE_KEY):
        left, right = F.col(name), F.col(f"other_{name}")
        is_later = (left > right) | ((left == right) & is_later)
    return is_later


def _pair_with_earliest(
    hot_entries: DataFrame, threshold: Threshold, steps: IntermediateTables
) -> DataFrame:
    """Pair each line with the earliest line that shares its hot token and the next prefix token.

    Joining on a single token would mostly match unrelated lines. The result is materialized.
    """
    token_pair_hash = F.xxhash64("token", "after").alias("tokens")
    entries = hot_entries.filter(_in_short_prefix(threshold)).select(
        token_pair_hash, *_LINE_KEY, *SIGNATURE_COLUMNS
    )
    entries = steps.store(sift_repeats(entries, F.col("tokens"))[0])
    other_line = F.struct(
        *[
            F.col(name).alias(f"other_{name}")
            for name in (*_LINE_KEY, *SIGNATURE_COLUMNS)
        ]
    )
    token_groups = entries.groupBy("tokens").agg(
        F.min(other_line).alias("first"), F.count("*").alias("n")
    )
    earliest = token_groups.filter(F.col("n") > 1).select("tokens", "first.*")
    joined = salted_join(entries, earliest, ["tokens"], "inner")
    pairs = steps.store(
        _select_candidate_pairs(
            joined, _is_later() & threshold.may_be_reached()
        ).distinct()
    )
    steps.free(entries)
    return pairs


def _join_hot_tokens(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Find unresolved pairs for hot tokens, using a join whose skewed partitions Spark can split.

    Known duplicates (``settled``) probe a separate bucket that contains only unresolved lines.
    """
    is_duplicate = F.col("settled")
    bucket_flags = F.when(is_duplicate, F.lit([False])).otherwise(F.lit([False, True]))
    probe_entries = entries.withColumn("aside", is_duplicate)
    index_entries = entries.filter(_in_short_prefix(threshold)).withColumn(
        "aside", F.explode(bucket_flags)
    )
    return _find_unresolved_pairs(
        _pack_entries(probe_entries, threshold),
        _pack_entries(index_entries, threshold),
        threshold,
    )


def _join_rare_tokens(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Find unresolved pairs for tokens that occur in few lines.

    Both sides reuse one shuffle of the short prefixes. The probe side adds the remaining prefix
    tokens, which are co-partitioned so that the join needs no additional shuffle.
    """
    num_partitions = get_shuffle_partitions(entries.sparkSession)
    is_short = _in_short_prefix(threshold)
    bucketed = entries.withColumn("aside", F.lit(False))
    short_entries, remaining_entries = (
        _pack_entries(bucketed.filter(condition), threshold).repartition(
            num_partitions, _join_bucket("")
        )
        for condition in (is_short, ~is_short)
    )
    return _find_unresolved_pairs(
        short_entries.union(remaining_entries).hint("merge"), short_entries, threshold
    )


def _join_bucket(side: str) -> Column:
    return F.shiftrightunsigned(f"{side}tokens", 32)


def _find_unresolved_pairs(
    probe_entries: DataFrame, index_entries: DataFrame, threshold: Threshold
) -> DataFrame:
    """Join packed entries into candidate pairs, skipping those whose later line is a known duplicate.

    The larger line of each pair probes for the smaller one. Lines that also share the previous
    prefix token are skipped because they were already paired on that token.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    is_duplicate = F.col("settled")
    index_entries = index_entries.toDF(
        *[f"other_{name}" for name in index_entries.columns]
    )
    sizes_compatible = size.between(other_size, F.col("other_largest")) & (
        other_size <= F.col("largest")
    )
    is_larger = (size > other_size) | _is_later()
    is_unresolved = ~F.when(_is_later(), is_duplicate).otherwise(F.col("other_settled"))
    is_new_pair = (F.col("before") == 0) | (F.col("before") != F.col("other_before"))
    same_bucket = _join_bucket("") == _join_bucket("other_")
    joined = probe_entries.join(index_entries, same_bucket).withColumns(
        _unpack_entry("") | _unpack_entry("other_")
    )
    is_candidate = threshold.may_be_reached() & is_larger & is_unresolved & is_new_pair
    return _select_candidate_pairs(joined.filter(sizes_compatible), is_candidate)


def _pack_entries(entries: DataFrame, threshold: Threshold) -> DataFrame:
    """Pack entries into fewer columns, since each shuffled column costs eight bytes even if null.

    ``before`` is encoded as 0 for the first token of a prefix.
    """
    size, position = F.col("size"), F.col("position")
    bucket = 2 * F.col("token") + F.col("aside").cast("long")
    previous_token = F.zeroifnull(F.col("before") + 1)
    max_match_size = F.least(
        threshold.largest_partner(size, position), F.lit(_MAX_SIZE)
    )
    return entries.select(
        _pack_ints(bucket, previous_token).alias("tokens"),
        _pack_ints(size, 2 * max_match_size + F.col("settled").cast("long")).alias(
            "sizes"
        ),
        _pack_ints(F.col("text_hash"), F.col("number")).alias("line"),
        *("doc_id", "all", "half"),
        F.when(F.isnotnull("cross"), F.struct("cross", "quarter")).alias("more"),
    )


def _unpack_entry(side: str) -> dict[str, Column]:
    """Unpack the :func:`_pack_entries` columns whose names are prefixed with ``side``."""
    size, max_size_and_flag = _unpack_ints(f"{side}sizes")
    text_hash, line_number = _unpack_ints(f"{side}line")
    columns = {
        "before": _unpack_ints(f"{side}tokens")[1],
        "size": size,
        "largest": F.shiftright(max_size_and_flag, 1),
        "settled": max_size_and_flag.bitwiseAND(1) == 1,
        "text_hash": text_hash.cast("int"),
        "number": line_number.cast("int"),
        "cross": F.col(f"{side}more.cross"),
        "quarter": F.col(f"{side}more.quarter"),
    }
    return {side + name: column for name, column in columns.items()}


def _find_duplicate_lines(
    pairs: DataFrame, texts: DataFrame, threshold: Threshold, steps: IntermediateTables
) -> DataFrame:
    """Verify pairs against their tokens and materialize the later line's key for each match.

    One match removes a line, so its other candidates are verified only if the earliest one fails.
    """
    line_tokens = steps.store(_get_candidate_tokens(pairs, texts))
    earliest_pairs = pairs.groupBy("later").agg(F.min("earlier").alias("earlier"))
    initial_results = steps.store(_verify_pairs(earliest_pairs, line_tokens, threshold))
    unmatched = initial_results.filter(~F.col("similar")).select(
        "later", F.col("earlier").alias("tried")
    )
    remaining_pairs = pairs.join(unmatched, "later").filter(
        F.col("earlier") != F.col("tried")
    )
    matches = initial_results.union(
        _verify_pairs(remaining_pairs, line_tokens, threshold)
    ).filter("similar")
    duplicates = steps.store(matches.select("later.*").distinct())
    steps.free(line_tokens, initial_results)
    return duplicates


def _get_candidate_tokens(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the line key and space-separated tokens of each line in a candidate pair.

    Most documents have no candidates, so a Bloom filter keeps their text out of the shuffle. Using
    a single string avoids the 16 or more bytes that each token would take in a shuffled array.
    """
    line_keys = pairs.select(F.inline(F.array("later", "earlier")))
    numbers_by_doc = (
        line_keys.distinct()
        .groupBy(DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list("number").alias("numbers"))
    )

    def select_lines(lines: Column) -> Column:
        return F.transform("numbers", lambda number: F.struct(number, lines[number]))

    line = F.inline(let(_split_lines(F.col("text")), select_lines)).alias(
        "number", "line"
    )
    tokens = F.concat_ws(" ", token_set(F.col("line"))).alias("tokens")
    prefiltered, _ = split_by_bloom_filter(
        texts, F.xxhash64("doc_id"), line_keys.select(F.xxhash64("doc_id"))
    )
    candidate_docs = prefiltered.join(
        numbers_by_doc.hint("shuffle_hash"), DOCUMENT_KEY_COLUMNS
    ).dropDuplicates(DOCUMENT_KEY_COLUMNS)
    return candidate_docs.select(*DOCUMENT_KEY_COLUMNS, line).select(
        F.struct(_LINE_KEY).alias("place"), tokens
    )


def _verify_pairs(
    pairs: DataFrame, tokens: DataFrame, threshold: Threshold
) -> DataFrame:
    """Flag each pair as ``similar`` if its exact Jaccard similarity meets the threshold."""
    for side in ("later", "earlier"):
        pairs = pairs.join(tokens.toDF(side, f"{side}_tokens"), side)
    token_sets = {
        name: F.split(name, " ") for name in ("later_tokens", "earlier_tokens")
    }
    overlap = F.size(F.array_intersect(*token_sets))
    min_overlap = threshold.overlap(
        F.size("later_tokens").cast("long"), F.size("earlier_tokens")
    )
    result = F.struct((overlap >= min_overlap).alias("similar"))
    return with_struct_fields(pairs.withColumns(token_sets), result).select(
        "later", "earlier", "similar"
    )


def _build_dedup_result(kept_numbers: Column) -> Column:
    """Build the struct of output columns, keeping the lines in ``kept_numbers`` and blank lines.

    As a fast path, text with no more lines than ``kept_numbers`` is returned without being split.
    """
    text = F.col("text")
    empty_array = F.array().cast("array<int>")

    def build_struct(n_lines: Column, removed: Column, kept_text: Column) -> Column:
        return F.struct(
            n_lines.alias("n_lines"),
            removed.alias("removed_lines"),
            kept_text.alias("kept_text"),
        )

    def filter_lines(lines: Column) -> Column:
        n_lines = F.coalesce(F.array_size(lines), F.lit(0))
        non_blank_numbers = F.array_compact(
            F.transform(lines, lambda line, i: F.when(has_tokens(line), i))
        )
        removed_numbers = F.when(
            F.isnotnull("doc_id"),
            F.array_except(non_blank_numbers, F.coalesce(kept_numbers, empty_array)),
        )

        def remove_lines(removed: Column) -> Column:
            kept_slices = F.zip_with(
                F.array_prepend(removed, -1),
                F.array_append(removed, n_lines),
                lambda prev_removed, next_removed: F.slice(
                    lines, prev_removed + 2, next_removed - prev_removed - 1
                ),
            )
            return build_struct(
                n_lines, removed, F.array_join(F.flatten(kept_slices), "\n")
            )

        return let(F.coalesce(removed_numbers, empty_array), remove_lines)

    n_kept = F.array_size(kept_numbers)
    first_lines = F.call_function("substring_index", text, F.lit("\n"), n_kept)
    is_unchanged = F.octet_length(first_lines) == F.octet_length(text)
    return F.when(is_unchanged, build_struct(n_kept, empty_array, text)).otherwise(
        let(_split_lines(text), filter_lines)
    )
