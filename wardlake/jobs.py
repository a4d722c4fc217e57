"""Registry of jobs by name. Each job takes a SparkSession and a table source, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlake import (
    audits,
    clinical,
    estimates,
    identity,
    insurance,
    listings,
    loading,
    maintenance,
    models,
    network,
    operations,
    plans,
    reports,
    revenue,
    streaming,
)

PACKAGES = (
    plans,
    loading,
    audits,
    maintenance,
    reports,
    revenue,
    insurance,
    operations,
    clinical,
    identity,
    network,
    estimates,
    models,
    streaming,
    listings,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
