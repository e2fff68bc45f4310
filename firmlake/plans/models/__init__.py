"""Prediction and scoring models trained on registry data."""

from firmlake.plans.models.anomalies import shell_company_scores
from firmlake.plans.models.classifiers import (
    activity_from_name,
    closure_risk_model,
    company_size_imputation,
)
from firmlake.plans.models.forecast import openings_forecast
from firmlake.plans.models.segments import municipality_segments

__all__ = [
    "closure_risk_model",
    "activity_from_name",
    "company_size_imputation",
    "municipality_segments",
    "openings_forecast",
    "shell_company_scores",
]
