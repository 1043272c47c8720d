"""Helpers for building literal expressions."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending all values in one JVM call, unlike ``F.lit(list)``."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
