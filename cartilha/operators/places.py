"""Enrich state and municipality codes with their official names."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.domain import UNKNOWN_NAME, GeoDimension
from cartilha.functions.rules import is_known, clean_name
from cartilha.operators.lookups import Lookup
from cartilha.session import run_in_parallel

PlaceNames = Mapping[GeoDimension, DataFrame]


def deduplicate_place_names(lookup_df: DataFrame, dim: GeoDimension) -> DataFrame:
    """Deduplicate a lookup to one row per known code to prevent join fan-out.

    If a code has several spellings, the minimum is used so that reruns are deterministic. The name
    is null for a code that has only blank names.
    """
    known_df = lookup_df.filter(is_known(dim.code))
    return known_df.groupBy(dim.code).agg(F.min(clean_name(dim.name)).alias(dim.name))


def join_names_to_facts(df: DataFrame, names: PlaceNames) -> DataFrame:
    """Add each place name after its code in student or event rows, where join keys are skewed."""
    lookups = run_in_parallel(
        df.sparkSession, lambda dim: Lookup.measured(names[dim]), names
    )
    return _join_place_names(
        df, names, lambda left, dim: lookups[dim].join_to(left, [dim.code])
    )


def join_names_to_aggregates(agg_df: DataFrame, names: PlaceNames) -> DataFrame:
    """Add each place name after its code in aggregated rows, where join keys are not skewed."""
    return _join_place_names(
        agg_df, names, lambda df, dim: df.join(names[dim], dim.code, "left")
    )


def _join_place_names(
    df: DataFrame,
    dims: Iterable[GeoDimension],
    join_fn: Callable[[DataFrame, GeoDimension], DataFrame],
) -> DataFrame:
    columns = list(df.columns)
    for dim in dims:
        df = join_fn(df, dim).fillna(UNKNOWN_NAME, [dim.name])
        columns.insert(columns.index(dim.code) + 1, dim.name)
    return df.select(*columns)
