"""Line signatures and candidate filters for the set-similarity join.

The filters follow Xiao, Wang, Lin and Yu (2008). Each line's tokens are sorted in a global order,
rarest first. Two similar lines must then share one of their first few tokens (prefix filter), have
similar token counts (length filter), and have enough tokens left after the shared one (positional
filter). A per-line bitmap prunes most other pairs. None of the filters produces false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.columns import numeric_array_literal
from cartilha.session import default_settings, get_shuffle_partitions

# Tokens are counted by hash slot, so the frequency table has a fixed size.
_SLOT_BITS = 18
# The columnar hash map causes fewer CPU cache misses than the row-based one for per-task counts.
_FAST_HASH_MAP_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(_SLOT_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# A token's sort key is its slot's frequency level (two levels per doubling) followed by its hash.
_HASH_BITS = 56
# Tokens below this level occur in fewer than 256 distinct lines.
_COMMON_LEVEL = 16
# Bitmap word -> (line size above which it is computed, hash bit mask that selects its tokens).
_BITMAP_WORDS = {
    "all": (0, 0),
    "half": (64, 64),
    "cross": (160, 128),
    "quarter": (160, 192),
}
# Whitespace characters other than the space that can occur within a line.
_RARE_WHITESPACE = "\t\v\f\r"

SIGNATURE_COLUMNS = ("size", *_BITMAP_WORDS)
# Once this many lines share a token, comparing all pairs is too expensive.
HOT_TOKEN_THRESHOLD = 1 << _COMMON_LEVEL // 2


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold of ``part / whole`` and its filter bounds, in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Create a threshold from a decimal similarity value."""
        return cls(*Fraction(str(similarity)).as_integer_ratio())

    def overlap(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of tokens that two similar lines of these sizes must share."""
        return _ceil_div((size + other_size) * self.part, self.part + self.whole)

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared token with any similar line."""
        return (size - _ceil_div(size * self.part, self.whole) + 1).cast("int")

    def short_prefix_length(self, size: Column) -> Column:
        """Return the prefix length needed to match similar lines of equal or greater size."""
        return (size - self.overlap(size, size) + 1).cast("int")

    def may_be_reached(self) -> Column:
        """Check whether a signature and its ``other_`` counterpart pass the length and bitmap filters."""
        size = F.col("size")
        other_size = F.col("other_size")
        passes_length_filter = (
            F.least(size, other_size) * self.whole
            >= F.greatest(size, other_size) * self.part
        )
        all_diff, half_diff, cross_diff, quarter_diff = (
            F.zeroifnull(F.col(word).bitwiseXOR(F.col(f"other_{word}")))
            for word in _BITMAP_WORDS
        )
        # Derive bitmaps for four disjoint token subsets. Each set bit implies an unshared token.
        half_only_diff = half_diff.bitwiseXOR(quarter_diff)
        cross_only_diff = cross_diff.bitwiseXOR(quarter_diff)
        subset_diffs = (
            quarter_diff,
            half_only_diff,
            cross_only_diff,
            all_diff.bitwiseXOR(half_diff).bitwiseXOR(cross_only_diff),
        )
        hamming_distance = sum(map(F.bit_count, subset_diffs))
        passes_bitmap_filter = hamming_distance * (self.part + self.whole) <= (
            size + other_size
        ) * (self.whole - self.part)
        return passes_length_filter & passes_bitmap_filter

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a similar line, given the first shared token's ``position``.

        This is the positional filter. At position 0 it reduces to the length filter.
        """
        numerator = (size - position) * (self.part + self.whole) - size * self.part
        return F.call_function("div", numerator, F.lit(self.part))


def token_set(line: Column) -> Column:
    """Return a line's distinct lowercase, whitespace-separated tokens."""
    return F.array_remove(F.array_distinct(_split_tokens(line)), "")


def has_tokens(text: Column) -> Column:
    """Check whether a line or text contains any non-whitespace characters."""
    return F.ltrim(text, F.lit(f" \n{_RARE_WHITESPACE}")) != ""


def is_common(key: Column) -> Column:
    """Check whether a token key's frequency level is high enough that the token could be hot."""
    return key >= _COMMON_LEVEL << _HASH_BITS


def token_hashes(line: Column) -> Column:
    """Return the 64-bit hashes of a line's :func:`token_set`."""
    hashes = F.transform(_split_tokens(line), lambda token: F.xxhash64(token))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def compute_rarity_levels(lines: DataFrame) -> Column:
    """Build an array literal of each slot's frequency level from the ``hashes`` of all lines."""
    spark = lines.sparkSession
    # Each task shuffles a count for nearly every slot regardless of input size, so use few tasks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8
    )
    hashes = lines.coalesce(num_partitions).select(F.explode("hashes").alias("hash"))
    by_slot = hashes.groupBy(_hash_slot(F.col("hash")).cast("int"))
    with default_settings(spark, _FAST_HASH_MAP_CONF):
        level_table = by_slot.agg(F.floor(2 * F.log2(F.count("*")))).toArrow()
    levels = dict(zip(*level_table.to_pydict().values()))
    return numeric_array_literal(
        [levels.get(slot, 0) for slot in range(1 << _SLOT_BITS)], "long"
    )


def with_signatures(
    lines: DataFrame, levels: Column, threshold: Threshold
) -> DataFrame:
    """Replace each line's ``hashes`` with its ``SIGNATURE_COLUMNS`` and ``prefix`` of token keys."""

    def build_sort_key(token_hash: Column) -> Column:
        level = F.shiftleft(levels[_hash_slot(token_hash)], _HASH_BITS)
        return level.bitwiseOR(token_hash.bitwiseAND((1 << _HASH_BITS) - 1))

    # Spark sorts an array much faster when its elements are non-nullable.
    sorted_keys = F.sort_array(
        F.transform(
            "hashes", lambda token_hash: F.zeroifnull(build_sort_key(token_hash))
        )
    )
    size = F.size("hashes").cast("long")
    return lines.select(
        *lines.drop("hashes").columns,
        F.slice(sorted_keys, 1, threshold.prefix_length(size)).alias("prefix"),
        size.alias("size"),
        *[
            F.when(size > size_cutoff, _parity_bitmap(F.col("hashes"), mask)).alias(
                word
            )
            for word, (size_cutoff, mask) in _BITMAP_WORDS.items()
        ],
    )


def _split_tokens(line: Column) -> Column:
    """Split a line into tokens, possibly including empty strings. A regex would be much slower."""
    # Searching bytes is faster than searching strings, and these bytes occur in no other UTF-8 character.
    encoded = line.cast("binary")
    has_rare_whitespace = reduce(
        or_, (F.contains(encoded, F.lit(char.encode())) for char in _RARE_WHITESPACE)
    )
    normalized = F.translate(line, _RARE_WHITESPACE, " " * len(_RARE_WHITESPACE))
    return F.split(
        F.lower(F.when(has_rare_whitespace, normalized).otherwise(line)), " "
    )


def _hash_slot(token_hash: Column) -> Column:
    return token_hash.bitwiseAND((1 << _SLOT_BITS) - 1)


def _parity_bitmap(hashes: Column, mask: int) -> Column:
    """Build a 64-bit bitmap in which each hash matching ``mask`` flips a bit chosen by its low byte."""
    single_bits = [*(1 << position for position in range(63)), -1 << 63]
    xor_masks = [
        single_bits[byte % 64] if byte & mask == mask else 0 for byte in range(256)
    ]
    xor_lookup = numeric_array_literal(xor_masks, "long")
    empty_bitmap = F.lit(0).cast("long")
    return F.aggregate(
        hashes,
        empty_bitmap,
        lambda acc, token_hash: acc.bitwiseXOR(xor_lookup[token_hash.bitwiseAND(255)]),
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))
