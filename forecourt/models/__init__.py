"""Statistical models for setting goals, budgeting prizes and prioritising reviews."""

from forecourt.models.anomalies import gaming_anomaly_scores
from forecourt.models.attainment import goal_attainment_scores
from forecourt.models.effects import incentive_effect_estimate
from forecourt.models.forecast import volume_forecast
from forecourt.models.peers import comparable_stations
from forecourt.models.ratings import attendant_ratings
from forecourt.models.return_risk import return_risk_scores
from forecourt.models.segments import attendant_segments

__all__ = [
    "attendant_ratings",
    "attendant_segments",
    "comparable_stations",
    "gaming_anomaly_scores",
    "goal_attainment_scores",
    "incentive_effect_estimate",
    "return_risk_scores",
    "volume_forecast",
]
