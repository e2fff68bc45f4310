"""Reports with exact statistics and listings from the registry."""

from firmlake.plans.reports.activities import (
    activity_pairs,
    location_quotients,
    top_activities_by_municipality,
)
from firmlake.plans.reports.companies import company_summary, prospect_list
from firmlake.plans.reports.demography import (
    closure_reasons,
    cohort_survival,
    openings_closures_monthly,
    tax_regime_membership,
)
from firmlake.plans.reports.geography import (
    geography_sector_rollup,
    interstate_branch_flows,
)
from firmlake.plans.reports.lookalikes import shared_addresses, similar_trade_names
from firmlake.plans.reports.sizes import municipality_size_pivot, size_class_crosstab

__all__ = [
    "size_class_crosstab",
    "municipality_size_pivot",
    "geography_sector_rollup",
    "interstate_branch_flows",
    "openings_closures_monthly",
    "cohort_survival",
    "closure_reasons",
    "tax_regime_membership",
    "top_activities_by_municipality",
    "location_quotients",
    "activity_pairs",
    "company_summary",
    "prospect_list",
    "shared_addresses",
    "similar_trade_names",
]
