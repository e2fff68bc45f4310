"""Data quality checks for the source tables and the fact table."""

from firmlake.plans.quality.audits import (
    headquarters_audit,
    mei_rule_conflicts,
    simples_ownership_conflicts,
)
from firmlake.plans.quality.codes import (
    municipality_code_audit,
    unclassified_size_causes,
)
from firmlake.plans.quality.join_keys import (
    duplicate_join_keys,
    fact_row_reconciliation,
    join_coverage,
)
from firmlake.plans.quality.profile import fact_column_profile
from firmlake.plans.quality.validation import establishment_validation

__all__ = [
    "establishment_validation",
    "duplicate_join_keys",
    "join_coverage",
    "fact_row_reconciliation",
    "fact_column_profile",
    "headquarters_audit",
    "mei_rule_conflicts",
    "simples_ownership_conflicts",
    "unclassified_size_causes",
    "municipality_code_audit",
]
