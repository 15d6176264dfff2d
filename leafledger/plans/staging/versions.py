"""Version history of all workbooks submitted to a warehouse.

Batch runs, deliveries and streams all record their workbooks in one table and compare against it,
so the latest version of a base name does not depend on arrival order or ingestion path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from leafledger.operators.joins import filter_by_values
from leafledger.runtime import materialize
from leafledger.sources.warehouse import Changes, Release
from leafledger.sources.workbooks import (
    VERSION_ORDER,
    with_source_file,
    find_superseded_versions,
)

VERSIONS_TABLE = "workbook_versions"

_VERSION_KEY = list(VERSION_ORDER)


class VersionComparison(NamedTuple):
    """Incoming (``offered``), stored (``known``) and ``superseded`` versions of some base names."""

    offered: DataFrame
    known: DataFrame
    superseded: DataFrame

    @property
    def current(self) -> DataFrame:
        """The incoming workbooks that are the latest version of their base name."""
        return self.offered.join(self.superseded, _VERSION_KEY, "anti")

    @property
    def still_current(self) -> DataFrame:
        return self.known.join(self.superseded, _VERSION_KEY, "anti")

    def noted(self) -> Changes:
        new_versions = self.offered.join(self.known, _VERSION_KEY, "anti")
        return Changes(
            append={VERSIONS_TABLE: new_versions},
            partition_by={VERSIONS_TABLE: "source_file"},
        )


def compare_versions(base: Release, workbooks: DataFrame) -> VersionComparison:
    """Compare workbooks with stored versions by name and timestamp.

    Only the buckets for the incoming base names are read.
    """
    incoming = with_source_file(workbooks.select(*VERSION_ORDER, "kind"))
    if not base.n_rows(VERSIONS_TABLE):
        return VersionComparison(
            incoming, incoming.limit(0), find_superseded_versions(incoming)
        )
    incoming = materialize(incoming, "offered-versions")
    existing = filter_by_values(
        base.tables[VERSIONS_TABLE].near(incoming), incoming.select("source_file")
    )
    existing = materialize(existing, "known-versions")
    all_versions = incoming.unionByName(existing.join(incoming, _VERSION_KEY, "anti"))
    return VersionComparison(incoming, existing, find_superseded_versions(all_versions))
