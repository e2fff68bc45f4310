"""Silver layer: load landed archives into tables and merge the change feed into them."""

from firmlake.plans.silver.code_lists import code_list_archive_load
from firmlake.plans.silver.history import (
    establishment_history,
    month_end_active_stock,
    relocation_flows,
)
from firmlake.plans.silver.loading import (
    archives_to_silver,
    company_archive_merge,
    establishment_archive_load,
)
from firmlake.plans.silver.rosters import partner_changes
from firmlake.plans.silver.typed import establishments_typed
from firmlake.plans.silver.updates import (
    establishment_field_changes,
    establishment_upsert,
)

__all__ = [
    "archives_to_silver",
    "establishment_archive_load",
    "company_archive_merge",
    "code_list_archive_load",
    "partner_changes",
    "establishments_typed",
    "establishment_upsert",
    "establishment_field_changes",
    "establishment_history",
    "month_end_active_stock",
    "relocation_flows",
]
