"""Gold layer jobs for the establishment fact table and its intermediate datasets."""

from firmlake.plans.fact.build import registry_fact, registry_fact_build
from firmlake.plans.fact.export import labelled_state_export
from firmlake.plans.fact.partners import partner_lists, partner_records
from firmlake.plans.fact.refresh import (
    fact_incremental_refresh,
    gated_fact_refresh,
    gold_republication,
)
from firmlake.plans.fact.size_classes import company_size_class
from firmlake.plans.fact.unique import (
    landed_release_fact,
    size_class_migration,
    unique_establishment_fact,
)

__all__ = [
    "registry_fact",
    "registry_fact_build",
    "gated_fact_refresh",
    "fact_incremental_refresh",
    "gold_republication",
    "unique_establishment_fact",
    "landed_release_fact",
    "partner_lists",
    "partner_records",
    "company_size_class",
    "size_class_migration",
    "labelled_state_export",
]
