"""Graph analysis of companies, their owners and their partners."""

from firmlake.plans.network.groups import (
    distance_to_unfit,
    economic_group_summary,
    economic_groups,
    partner_communities,
)
from firmlake.plans.network.identity import partner_identity_resolution
from firmlake.plans.network.ownership import (
    ownership_cycles,
    ownership_influence,
    ultimate_owners,
)
from firmlake.plans.network.partners import (
    foreign_partner_countries,
    interlocked_companies,
    partner_portfolios,
)
from firmlake.plans.network.successors import successor_companies

__all__ = [
    "partner_portfolios",
    "interlocked_companies",
    "foreign_partner_countries",
    "successor_companies",
    "partner_identity_resolution",
    "economic_groups",
    "economic_group_summary",
    "partner_communities",
    "distance_to_unfit",
    "ultimate_owners",
    "ownership_cycles",
    "ownership_influence",
]
