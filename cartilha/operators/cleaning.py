"""Generic, schema-driven cleaning transformations."""

from collections import Counter
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cartilha.errors import SchemaError
from cartilha.operators.sieve import sift_repeats
from cartilha.session import get_shuffle_partitions

REPEATS_PER_RUN = 100_000


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``SchemaError`` if any would collide."""
    names = [name.lower() for name in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaError(f"column names differ only in case: {', '.join(duplicates)}")
    return df if names == df.columns else df.toDF(*names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and widening types."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the columns of ``df`` but no lineage to its source."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return df.sparkSession.range(0).select(*columns)


def count_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``count_col``.

    Most rows are unique, and only their hash is shuffled. Candidate duplicates are compared on all
    columns and aggregated map-side before the shuffle, however often a row repeats. ``df`` is read
    three times and must be deterministic.
    """
    # Equal maps, and strings that are equal under a collation, may have different hashes.
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and " collate " not in dtype
    ]
    candidates, unique = sift_repeats(
        df, F.xxhash64(F.lit(0), *map(column_named, hash_cols))
    )
    counted = candidates.groupBy(*map(column_named, df.columns)).agg(
        F.count("*").alias(count_col)
    )
    # Grouping normalises -0.0 to 0.0; adding zero does the same for the ungrouped rows.
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    normalised = {
        name: column_named(name) + F.lit(0).cast("float") for name in float_cols
    }
    return counted.union(
        unique.withColumns(normalised).select("*", F.lit(1).cast("long"))
    )


def repeat_rows(
    df: DataFrame, count_col: str, run_length: int = REPEATS_PER_RUN
) -> DataFrame:
    """Invert :func:`count_copies`: repeat each row ``count_col`` times, dropping zero counts.

    Large counts are split into runs that are repartitioned before being exploded, to avoid skew.
    """
    run_start = F.explode(F.sequence(F.lit(1), count_col, F.lit(run_length)))
    runs = df.filter(F.col(count_col) > 0).withColumn("_first", run_start)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    repartitioned = runs.repartition(num_partitions, *map(column_named, runs.columns))
    run_end = F.least(count_col, F.col("_first") + (run_length - 1))
    repeated = repartitioned.withColumn(
        "_copy", F.explode(F.sequence("_first", run_end))
    )
    return repeated.drop(count_col, "_first", "_copy")


def trim_string_columns(df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Trim spaces, but no other whitespace, from all string columns not listed in ``untouched``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    trimmed = {
        name: F.trim(column_named(name))
        for name in string_cols
        if name not in untouched
    }
    return df.withColumns(trimmed)
