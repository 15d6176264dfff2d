"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from leafledger.catalog import all_queries
from leafledger.operators.merge import upsert_by_key
from leafledger.plans.cleaning.bryophytes import clean_bryophytes
from leafledger.plans.cleaning.citations import clean_citations
from leafledger.plans.cleaning.trees import clean_bed_inventory, clean_specimens
from leafledger.sources.inputs import read_input
from leafledger.sources.workbooks import filter_header_chunks, ingest_workbooks
from tests.support.files import build_workbook
from tests.support.tables import timestamp_at, append_input_file, rows


@pytest.fixture
def plan_of(capsys, settings):
    settings("spark.sql.maxMetadataStringLength", "1000")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("clean", "table", "n_shuffles"),
    [
        (clean_specimens, "specimen_rows", 0),
        (clean_bed_inventory, "bed_rows", 0),
        (clean_bryophytes, "bryophyte_rows", 1),
        (clean_citations, "citation_rows", 1),
    ],
)
def test_cleaning_avoids_python_udfs_and_shuffles_at_most_once(
    spark, small_dir, plan_of, clean, table, n_shuffles
):
    plan = plan_of(clean(read_input(spark, small_dir, table)))
    assert count_shuffles(plan) == n_shuffles
    assert not re.search("Python|Arrow|SinglePartition|Join", plan)


def test_filter_on_parsed_names_does_not_repeat_parsing(spark, small_dir, plan_of):
    clean_df = clean_specimens(read_input(spark, small_dir, "specimen_rows"))
    assert (
        plan_of(clean_df.filter("genus IS NOT NULL AND needs_review")).count(
            "morfo-esp"
        )
        == 1
    )


def test_scan_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(all_queries()["approx_height_quantiles"](spark, small_dir))
    assert "ReadSchema: struct<family:string,height:string>" in plan


def test_small_upsert_does_not_shuffle_large_target(spark, plan_of):
    large_df = spark.range(10**12).selectExpr("id", "string(id) AS payload")
    plan = plan_of(
        upsert_by_key(
            large_df, spark.range(5).selectExpr("id", "'x' AS payload"), ["id"]
        )
    )
    assert not re.search(r"\) Exchange\nInput \[\d+\]: \[[^\]]*payload", plan)


def test_workbook_filter_is_pushed_down_and_content_is_not_shuffled(
    spark, tmp_path, plan_of, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    content = build_workbook({"S": [["made up"]]})
    for n in range(12):
        append_input_file(
            tmp_path,
            "workbooks",
            [(f"old/{n}.xlsx", "bryophyte", timestamp_at(1), content)],
        )
    append_input_file(
        tmp_path, "workbooks", [("new/0.xlsx", "arboretum", timestamp_at(2), content)]
    )
    chunks_df = ingest_workbooks(
        read_input(spark, str(tmp_path), "workbooks"), kinds=["bryophyte"]
    )
    plan = plan_of(chunks_df)
    assert re.search(
        r"PushedFilters: .*EqualTo\(kind,bryophyte\).*\nReadSchema: .*content", plan
    )
    assert not re.search(r"\) (Exchange|Sort)\nInput \[\d+\]: \[[^\]]*content", plan)
    assert rows(chunks_df.filter("source_file = '0.xlsx'"), "superseded", "rows") == [
        (True, None)
    ]
    assert filter_header_chunks(chunks_df).count() == 12


def test_integrate_sources_runs_bounded_number_of_jobs(spark, odd_dir):
    sc = spark.sparkContext
    sc.setJobGroup("integration", "jobs are counted")
    try:
        all_queries()["integrate_sources"](spark, odd_dir).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("integration")) <= 45
