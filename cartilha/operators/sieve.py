"""Fixed-size Bloom filtering that lets unaffected rows bypass a shuffle.

The filter can produce false positives but never false negatives. Candidate rows go through an
exact step afterwards, so a saturated filter affects performance but not correctness.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter table. Each hash sets three bits in one word.
WORDS = 1 << 18

_HELPER_COLUMNS = ("hash", "word", "bits")


def split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches on their 64-bit ``key_hash``.

    The filter is built from the single column of ``hashes_df``. ``rows`` is not shuffled, but each
    output re-evaluates it, so it must be deterministic.
    """
    hash_col, word_col, bits_col = temp_cols = [
        "_" * max(map(len, rows.columns)) + name for name in _HELPER_COLUMNS
    ]
    build_hash = F.col("hash")
    bloom_df = (
        hashes_df.toDF("hash")
        .groupBy(_word_index(build_hash))
        .agg(F.bit_or(_bit_mask(build_hash)))
    )
    joined_df = rows.withColumn(hash_col, key_hash).join(
        F.broadcast(bloom_df.toDF(word_col, bits_col)),
        _word_index(F.col(hash_col)) == F.col(word_col),
        "left",
    )
    is_candidate = (
        F.bitwise_not(F.zeroifnull(bits_col)).bitwiseAND(_bit_mask(F.col(hash_col)))
        == 0
    )
    return joined_df.filter(is_candidate).drop(*temp_cols), joined_df.filter(
        ~is_candidate
    ).drop(*temp_cols)


def sift_repeats(rows: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key_hash`` into possible duplicates and rows guaranteed to be unique."""
    counts_df = rows.groupBy(key_hash.alias("hash")).count()
    return split_by_bloom_filter(
        rows, key_hash, counts_df.filter(F.col("count") > 1).select("hash")
    )


def _word_index(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(WORDS))


def _bit_mask(key_hash: Column) -> Column:
    positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    one = F.lit(1).cast("long")
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in positions),
    )
