"""Statistical models. ``source`` points to either raw input data or a refreshed lakehouse."""

from cartilha.models.effects import adjusted_school_means, literacy_odds_model
from cartilha.models.forecasts import literacy_prediction, school_score_forecast
from cartilha.models.sampling import (
    absence_weight_raking,
    literacy_rate_resampled_error,
)
from cartilha.models.similarity import municipality_clusters, similar_school_peers

__all__ = [
    "adjusted_school_means",
    "literacy_odds_model",
    "literacy_prediction",
    "school_score_forecast",
    "absence_weight_raking",
    "literacy_rate_resampled_error",
    "similar_school_peers",
    "municipality_clusters",
]
