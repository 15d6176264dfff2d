"""Registry of the jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leafledger.plans.audits import queries as audits
from leafledger.plans.cleaning import queries as cleaning
from leafledger.plans.learning import queries as learning
from leafledger.plans.loading import queries as loading
from leafledger.plans.maintenance import queries as maintenance
from leafledger.plans.matching import queries as matching
from leafledger.plans.reports import queries as reports
from leafledger.plans.staging import queries as staging
from leafledger.streaming import queries as streaming

_QUERY_PACKAGES = (
    staging,
    cleaning,
    loading,
    maintenance,
    audits,
    reports,
    matching,
    learning,
    streaming,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions of every ``queries`` module."""
    return {
        name: member
        for module in _QUERY_PACKAGES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
