"""Row-level business rules shared by student records and measurement events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartilha.domain import (
    LITERACY_FLAG,
    LITERACY_CUTOFF,
    PRESENCE,
    SCORE,
    SHIFT,
    UNKNOWN_CODE,
)


def is_present() -> Column:
    """Check whether the student attended the test. Unknown attendance does not count."""
    return F.col(PRESENCE) == 1


def has_score() -> Column:
    """Check whether the reading score is non-null."""
    return F.col(SCORE).isNotNull()


def is_assessed() -> Column:
    """Check whether the student attended and has a score. Indicators are based on these rows."""
    return is_present() & has_score()


def has_literacy_flag() -> Column:
    """Check whether the source provides a valid literacy flag (0 or 1)."""
    return F.col(LITERACY_FLAG).isin(0, 1)


def reaches_cutoff(cutoff: float = LITERACY_CUTOFF) -> Column:
    """Check whether the unrounded score is at or above the cutoff."""
    return F.col(SCORE) >= cutoff


def flag_from_score(cutoff: float = LITERACY_CUTOFF) -> Column:
    """Derive the literacy flag (1 or 0) from the score. A null score yields 0."""
    return F.coalesce(reaches_cutoff(cutoff).cast("int"), F.lit(0))


def is_known(column: str) -> Column:
    """Check whether a code is neither null nor the ``UNKNOWN_CODE`` placeholder."""
    return F.col(column) != UNKNOWN_CODE


def fill_missing_codes(*columns: str) -> dict[str, Column]:
    """Return expressions, keyed by column name, that fill null codes with ``UNKNOWN_CODE``."""
    return {column: F.coalesce(column, F.lit(UNKNOWN_CODE)) for column in columns}


def clean_name(column: str) -> Column:
    """Trim a name and convert empty strings to null."""
    return F.nullif(F.trim(column), F.lit(""))


def normalise_shift() -> Column:
    """Trim and lowercase the school shift."""
    return F.lower(F.trim(SHIFT))
