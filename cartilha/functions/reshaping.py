"""Generator expressions that expand each row into a small, fixed number of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import (
    LEVEL,
    LEVEL_CODE,
    MUNICIPALITY_CODE,
    NETWORK,
    SCHOOL_ID,
    STATE_CODE,
    UNKNOWN_CODE,
)

# Maps each reporting level to its code column.
LEVEL_CODE_COLUMNS = {
    "brasil": None,
    "estado": STATE_CODE,
    "municipio": MUNICIPALITY_CODE,
    "dependencia": NETWORK,
    "escola": SCHOOL_ID,
}


def unpivot_values(
    values: Mapping[str | int, Column], key_col: str, value_col: str
) -> Column:
    """Unpivot same-typed ``values`` into one (``key_col``, ``value_col``) row per entry."""
    stack_args = [arg for key, value in values.items() for arg in (F.lit(key), value)]
    return F.stack(F.lit(len(values)), *stack_args).alias(key_col, value_col)


def explode_with_keys(keys: Sequence[str | int], array_col: str) -> Column:
    """Explode an array column, pairing each element with the key at the same index."""
    return F.explode(F.map_from_arrays(F.lit(list(keys)), array_col))


def explode_levels(*levels: str) -> Column:
    """Emit one row per reporting level with the level name and the row's code (0 if missing)."""
    unknown_code = F.lit(UNKNOWN_CODE).cast("long")
    codes = {
        level: F.coalesce(LEVEL_CODE_COLUMNS[level] or unknown_code, unknown_code)
        for level in levels
    }
    return unpivot_values(codes, LEVEL, LEVEL_CODE)
