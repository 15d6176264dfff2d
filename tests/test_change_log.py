"""Tests for the change log between releases."""

import pytest

from leafledger.cli import main
from leafledger.model.store import PARTITION_KEYS
from leafledger.plans.maintenance.change_log import build_change_log
from leafledger.sources.warehouse import Changes, Revision, Warehouse
from tests.support.costs import costs
from tests.support.tables import rows

N_AUTHORS = 2_000
RENUMBERED_CHANGES = [
    ("author", "0", "inserted", "name", None, "A7"),
    ("author", "7", "deleted", "name", "A7", None),
]


@pytest.fixture(scope="module")
def releases(spark):
    """Two releases of an author table with twenty buckets; the second changes one author's id."""
    warehouse = Warehouse(spark, bucket_rows=N_AUTHORS // 20)
    authors = spark.range(1, N_AUTHORS + 1).selectExpr(
        "id", "'A' || id AS name", "1 AS _hidden"
    )
    initial_load = Changes(
        {"author": authors}, partition_by=PARTITION_KEYS, n_rows={"author": N_AUTHORS}
    )
    first_release = warehouse.publish_changes(warehouse.current(), initial_load)
    id_rewrite = Revision(
        authors.filter("id = 7"),
        lambda stored_df: stored_df.selectExpr(
            "if(id = 7, 0, id) AS id", "name", "2 AS _hidden"
        ),
    )
    return first_release, warehouse.publish_changes(
        first_release, Changes(revise={"author": id_rewrite})
    )


def test_reads_only_rewritten_buckets(spark, releases):
    with costs(spark) as metrics:
        assert rows(build_change_log(*releases)) == RENUMBERED_CHANGES
    assert 0 < metrics.rows_read < N_AUTHORS / 5


def test_change_log_is_empty_for_same_release(releases):
    log_df = build_change_log(releases[1], releases[1])
    assert rows(log_df) == [] and log_df.columns == build_change_log(*releases).columns


def test_changes_command_compares_with_previous_or_given_release(
    spark, releases, tmp_path
):
    def run_changes(name, *options):
        root = releases[0].warehouse.root
        output = str(tmp_path / name)
        main(["changes", "--warehouse", root, "--output", output, *options])
        return spark.read.parquet(output)

    assert rows(run_changes("last")) == RENUMBERED_CHANGES
    assert rows(run_changes("all", "--since", "0"), "change") == N_AUTHORS * [
        ("inserted",)
    ]
    with pytest.raises(SystemExit, match="from 0 to 2"):
        run_changes("none", "--since", "3")
