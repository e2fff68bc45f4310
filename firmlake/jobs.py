"""Mapping of job names to job functions."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from firmlake import streaming
from firmlake.plans import (
    estimates,
    fact,
    landing,
    models,
    network,
    quality,
    reports,
    silver,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        landing,
        silver,
        fact,
        quality,
        reports,
        network,
        estimates,
        models,
        streaming,
    )
    for name in package.__all__
}
