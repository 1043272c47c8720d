"""Batch jobs that write tables. Each one returns what it stored, or a summary of it.

They write to ``target``; without one they use scratch space that lasts as long as the application.
"""

from cartilha.plans.bronze import (
    bronze_item,
    bronze_municipality,
    bronze_refresh,
    bronze_state,
    bronze_student,
)
from cartilha.plans.coverage import approx_distinct_coverage
from cartilha.plans.gold import (
    gold_indicator_municipality,
    gold_indicator_nation,
    gold_indicator_state,
    gold_latest_year_read,
    gold_refresh,
    gold_student,
)
from cartilha.plans.incremental import (
    gold_incremental_refresh,
    student_upsert_deliveries,
)
from cartilha.plans.quarantine import rejected_students
from cartilha.plans.refresh import batch_full_refresh
from cartilha.plans.silver import (
    silver_item,
    silver_municipality,
    silver_refresh,
    silver_state,
    silver_student,
)

__all__ = [
    "batch_full_refresh",
    "bronze_refresh",
    "silver_refresh",
    "gold_refresh",
    "bronze_student",
    "bronze_municipality",
    "bronze_state",
    "bronze_item",
    "silver_student",
    "silver_municipality",
    "silver_state",
    "silver_item",
    "gold_student",
    "gold_indicator_municipality",
    "gold_indicator_state",
    "gold_indicator_nation",
    "gold_latest_year_read",
    "gold_incremental_refresh",
    "student_upsert_deliveries",
    "rejected_students",
    "approx_distinct_coverage",
]
