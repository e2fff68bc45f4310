"""Parsing and matching for the run argument ``arquivo``, which selects the files to download.

The argument is a case-insensitive, comma-separated list of tokens. ``*`` selects everything; any other token
selects the multipart table folders and dimensions whose upper-case name contains it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.functions.text import strip_white_space
from firmlake.plans.landing.layout import MULTIPART_TABLES, add_dimensions
from firmlake.sources.lake import LakeOrPath, read_table

WILDCARD = "*"


def selection_token_audit(spark: SparkSession, lake: LakeOrPath) -> DataFrame:
    """List the names matched by each token in each run's file selection argument.

    This exposes two silent errors: a plural like ``Estabelecimentos`` selects nothing, and the empty
    token after a trailing comma selects everything.
    """
    runs = read_table(spark, lake, "landing_runs")
    tokens = runs.select(
        "run_id", F.posexplode(selection_tokens()).alias("pos", "token")
    )
    match_count = F.size("targets")
    return (
        add_dimensions(tokens, lake)
        .withColumn("targets", selected_names(F.col("token")))
        .withColumn(
            "effect",
            F.when(match_count == 0, "none")
            .when(match_count == F.size(_selectable_names()), "all")
            .otherwise("some"),
        )
        .drop("dimensions")
    )


def selection_tokens() -> Column:
    """Split ``arquivo`` into trimmed, upper-case tokens; null if the argument is null."""
    return F.transform(F.split(F.upper("arquivo"), ","), strip_white_space)


def is_selected(name: Column, tokens: Column) -> Column:
    """Return whether any token matches the name."""
    return F.exists(tokens, lambda token: _token_matches(token, name))


def selected_names(token: Column) -> Column:
    """Return the sorted names of the multipart tables and ``dimensions`` that a token matches."""
    return F.sort_array(
        F.filter(_selectable_names(), lambda name: _token_matches(token, name))
    )


def _selectable_names() -> Column:
    return F.array_union(
        "dimensions.dim", F.lit([table.folder.upper() for table in MULTIPART_TABLES])
    )


def _token_matches(token: Column, name: Column) -> Column:
    return (token == WILDCARD) | name.contains(token)
