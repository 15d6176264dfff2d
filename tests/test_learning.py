import math
from collections import Counter, defaultdict
from statistics import mean, median_low

import numpy as np
import pytest

from leafledger.plans.learning import queries
from leafledger.sources.warehouse import Warehouse
from tests.support.tables import append_input_file, read_records, rows, make_sheet_rows


def test_life_form_accuracy_is_comparable_to_genus_baseline(
    spark, medium_dir, tmp_path
):
    predictions = queries.predict_life_form(spark, medium_dir, str(tmp_path)).collect()
    genera = {
        (r["source_file"], r["source_row"]): (r["genus"] or "").strip()
        for r in read_records(medium_dir, "bryophyte_rows")
    }
    label_counts = defaultdict(Counter)
    for row in sorted(
        (row for row in predictions if row.data_split == "train"),
        key=lambda row: row.label,
    ):
        for genus in {genera[row[:2]], ""}:
            label_counts[genus][row.label] += 1
    test_rows = [row for row in predictions if row.data_split == "test"]
    baseline = mean(
        row.label
        == label_counts.get(genera[row[:2]], label_counts[""]).most_common(1)[0][0]
        for row in test_rows
    )
    accuracy = mean(row.label == row.predicted for row in test_rows)
    assert len(predictions) == len(genera) and {
        row.predicted for row in predictions
    } <= set(label_counts[""])
    assert accuracy >= baseline - 0.01
    metrics = Warehouse(spark, tmp_path).current()["life_form_accuracy"].first()
    assert tuple(metrics) == pytest.approx((len(test_rows), accuracy, baseline))


def test_height_imputation_outperforms_global_median(spark, medium_dir):
    predictions = queries.impute_heights(spark, medium_dir).collect()
    median_height = median_low(
        row.height_m for row in predictions if row.data_split == "train"
    )
    test_rows = [row for row in predictions if row.data_split == "test"]
    error = mean(abs(math.log(row.predicted_m / row.height_m)) for row in test_rows)
    assert error <= 0.8 * mean(
        abs(math.log(median_height / row.height_m)) for row in test_rows
    )
    assert all(0 < row.predicted_m < math.inf for row in predictions)


@pytest.mark.parametrize(
    ("job", "table", "change", "column"),
    [
        (
            queries.predict_life_form,
            "bryophyte_rows",
            {"life_form": "outra"},
            "predicted",
        ),
        (queries.impute_heights, "bed_rows", {"height": "999"}, "predicted_m"),
    ],
)
def test_predictions_are_independent_of_held_out_labels_and_row_order(
    spark, odd_dir, tmp_path, job, table, change, column
):
    modified_records = [
        row if row["source_row"] % 5 else row | change
        for row in read_records(odd_dir, table)
    ]
    append_input_file(tmp_path, table, modified_records[::-1])
    original, rerun = (
        rows(job(spark, path), "source_file", "source_row", column)
        for path in (odd_dir, str(tmp_path))
    )
    assert original == rerun
    assert all(prediction is not None for _, _, prediction in original)


@pytest.mark.parametrize("n_floras", [1, 3, 8])
def test_distinct_floras_get_separate_clusters(spark, tmp_path, n_floras):
    floras = ["Aa"] * 30 + [f"A{letter}" for letter in "abcdefgh"[:n_floras]]
    records = [
        row
        for n, genus in enumerate(floras)
        for row in make_sheet_rows([{"species_raw": genus}, {}], f"{n}.xlsx")
    ]
    append_input_file(tmp_path, "specimen_rows", records)
    assignments = queries.cluster_collections(spark, str(tmp_path)).collect()
    assert (
        len(assignments) == len(floras)
        and max(row.sq_distance for row in assignments) < 1e-9
    )
    assert n_floras <= len({row.cluster_no for row in assignments}) <= 8
