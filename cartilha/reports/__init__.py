"""Read-only reports. ``source`` holds either raw deliveries or a refreshed lakehouse."""

from cartilha.reports.audits import (
    conflicting_student_records,
    literacy_flag_audit,
    stratified_audit_sample,
)
from cartilha.reports.breakdowns import (
    attendance_by_municipality,
    dependency_indicators_yoy,
    indicator_rollup,
    school_indicators_yoy,
    weighted_indicators,
)
from cartilha.reports.consistency import gold_consistency_check, gold_restatements
from cartilha.reports.dashboard import (
    dashboard_bottom_municipalities,
    dashboard_headline,
    dashboard_literacy_by_dependency,
    dashboard_literacy_by_state,
    dashboard_municipality_detail,
    dashboard_proficiency_by_state,
    dashboard_top_municipalities,
)
from cartilha.reports.deliveries import delivery_changes, delivery_column_drift
from cartilha.reports.distribution import (
    approx_score_quantiles,
    cutoff_sensitivity,
    proficiency_bands,
    score_quartiles_by_municipality,
    student_percentiles,
)
from cartilha.reports.inequality import (
    inequality_gini_by_state,
    inequality_variance_split,
    national_change_by_state,
)
from cartilha.reports.items import item_hit_rates
from cartilha.reports.measurements import (
    batch_and_event_indicators,
    batch_stream_reconciliation,
    feed_unknown_territories,
    latest_events,
)
from cartilha.reports.monitoring import (
    gold_enrichment_balance,
    label_counts_unfiltered,
    silver_null_profile,
    silver_preview,
    silver_stage_counts,
)
from cartilha.reports.priorities import priority_schools
from cartilha.reports.standings import (
    low_performing_municipalities,
    municipality_biggest_movers,
    municipality_goal_tracking,
    municipality_rank_in_state,
)
from cartilha.reports.territories import (
    distinct_territories,
    municipality_current_names,
    state_code_mismatches,
    unmatched_territory_codes,
)

__all__ = [
    "dashboard_headline",
    "dashboard_literacy_by_state",
    "dashboard_proficiency_by_state",
    "dashboard_top_municipalities",
    "dashboard_bottom_municipalities",
    "dashboard_literacy_by_dependency",
    "dashboard_municipality_detail",
    "silver_stage_counts",
    "silver_null_profile",
    "silver_preview",
    "gold_enrichment_balance",
    "gold_consistency_check",
    "gold_restatements",
    "label_counts_unfiltered",
    "literacy_flag_audit",
    "conflicting_student_records",
    "stratified_audit_sample",
    "delivery_changes",
    "delivery_column_drift",
    "distinct_territories",
    "municipality_current_names",
    "unmatched_territory_codes",
    "state_code_mismatches",
    "school_indicators_yoy",
    "dependency_indicators_yoy",
    "indicator_rollup",
    "weighted_indicators",
    "attendance_by_municipality",
    "proficiency_bands",
    "cutoff_sensitivity",
    "score_quartiles_by_municipality",
    "student_percentiles",
    "approx_score_quantiles",
    "municipality_rank_in_state",
    "municipality_biggest_movers",
    "low_performing_municipalities",
    "municipality_goal_tracking",
    "priority_schools",
    "inequality_variance_split",
    "inequality_gini_by_state",
    "national_change_by_state",
    "item_hit_rates",
    "latest_events",
    "feed_unknown_territories",
    "batch_stream_reconciliation",
    "batch_and_event_indicators",
]
