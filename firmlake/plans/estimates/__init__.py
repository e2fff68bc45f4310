"""Sketch and sampling jobs for queries that are too expensive to compute exactly."""

from firmlake.plans.estimates.samples import stratified_survey_sample
from firmlake.plans.estimates.sketches import (
    approx_capital_quantiles,
    approx_distinct_partners,
    approx_frequent_contacts,
)

__all__ = [
    "approx_distinct_partners",
    "approx_capital_quantiles",
    "approx_frequent_contacts",
    "stratified_survey_sample",
]
