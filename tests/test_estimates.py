"""Compare approximate aggregates with exact results computed from the clean tables' SQL."""

from collections import defaultdict

import pytest

from leafledger.plans.reports import queries
from leafledger.statements import build_statement
from tests.support.tables import rows, run_sql


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_richness_is_within_tolerance(spark, folder):
    groups = defaultdict(list)
    for row in run_sql(folder, build_statement("clean_specimens")).to_pylist():
        groups["all", None].append(row)
        if row["family"]:
            groups["family", row["family"]].append(row)
    actual = rows(queries.approx_taxon_richness(spark, folder))
    assert {(scope, family): n for scope, family, n, _, _ in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for scope, family, _, n_taxa, n_tags in actual:
        trees = groups[scope, family]
        taxa = {(t["genus"], t["epithet"]) for t in trees if t["parse_status"] == "ok"}
        tags = {t["registration_number"] for t in trees} - {None}
        assert (n_taxa, n_tags) == pytest.approx((len(taxa), len(tags)), rel=0.03)


def test_approx_quantiles_are_observed_heights_within_rank_tolerance(spark, folder):
    heights_by_family = defaultdict(list)
    for row in run_sql(folder, build_statement("clean_bed_inventory")).to_pylist():
        if (row["height_m"] or 0) > 0:
            heights_by_family[row["family"]].append(row["height_m"])
    actual = rows(queries.approx_height_quantiles(spark, folder))
    assert {row[0]: row[1:4] for row in actual} == {
        f: (len(h), min(h), max(h)) for f, h in heights_by_family.items()
    }
    for family, n, _, _, *estimates in actual:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in heights_by_family[family]
            assert (
                sum(h < estimate for h in heights_by_family[family]) / n
                <= quantile + 0.01
            )
            assert (
                sum(h <= estimate for h in heights_by_family[family]) / n
                >= quantile - 0.01
            )
