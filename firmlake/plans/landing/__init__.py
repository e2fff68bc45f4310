"""Landing zone jobs: release discovery, freshness checks, download planning and pipeline gating."""

from firmlake.plans.landing.decisions import (
    landing_download_plan,
    landing_gate,
    landing_resume_plan,
)
from firmlake.plans.landing.diagnosis import landing_run_diagnosis
from firmlake.plans.landing.freshness import (
    folder_freshness,
    publication_dates,
    release_landing_lag,
)
from firmlake.plans.landing.inventory import duplicate_archives, landing_inventory
from firmlake.plans.landing.links import dimension_links, page_links, theme_file_counts
from firmlake.plans.landing.manifest import release_manifest
from firmlake.plans.landing.selection import selection_token_audit

__all__ = [
    "page_links",
    "publication_dates",
    "dimension_links",
    "theme_file_counts",
    "release_manifest",
    "selection_token_audit",
    "landing_inventory",
    "duplicate_archives",
    "folder_freshness",
    "release_landing_lag",
    "landing_download_plan",
    "landing_resume_plan",
    "landing_gate",
    "landing_run_diagnosis",
]
