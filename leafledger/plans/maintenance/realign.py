"""Keep tree ids stable when inserted rows shift their positions.

A load identifies a tree by its row, so inserting a row above it would reassign its id to another
tree. This module matches each edited row to the row that previously held the same tree, even if
some of its cells also changed. Each row has only a few candidates, so the cost stays linear.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, with_expressions
from leafledger.model.columns import ORIGIN_COLUMNS, POSITION_COLUMNS, SHEET_COLUMNS
from leafledger.model.store import HAS_ORIGIN
from leafledger.operators.facts import assign_fact_ids
from leafledger.operators.joins import lookup, split_by_bloom_filter
from leafledger.operators.merge import latest_per_key, find_repeated_keys
from leafledger.operators.ordered import (
    Record,
    RunningAggregate,
    prefix_scan,
    sample_split_points,
)
from leafledger.plans.cleaning.trees import clean_specimens
from leafledger.plans.loading.changes import run_load, build_upsert_changes
from leafledger.plans.loading.kinds import SPECIMENS
from leafledger.plans.loading.records import load_records
from leafledger.plans.loading.views import tree_view
from leafledger.plans.maintenance.edits import get_latest_edits
from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.warehouse import Changes, Release, Warehouse

# Score contributed by each matching column, and the minimum score to accept a match.
_MATCH_WEIGHTS = {
    "registration_number": 4,
    "name_normalized": 3,
    "location_description": 2,
    "family": 1,
    "sector": 1,
    "reproductive_status": 1,
}
_NEIGHBOUR_SHIFT_WEIGHT = 2
_MIN_MATCH_SCORE = 4

_MOVEMENT_EXPR = """CASE WHEN source_row IS NULL THEN 'gone'
                    WHEN previous_row IS NULL THEN 'new'
                    WHEN previous_row = source_row THEN 'stayed'
                    ELSE 'moved' END AS movement"""


def realign_shifted_rows(
    staged: DataFrame, ids: DataFrame, edits: DataFrame
) -> DataFrame:
    """Map the ``id`` of each staged position to the row that holds its tree after the edits.

    Returns one row per id, with its current ``source_row``, ``previous_row`` and ``movement``:
    'stayed', 'moved', 'new' (assigned the next free id) or 'gone' (overwritten by another tree).
    """
    slots = _build_edited_slots(staged, edits)
    matches = _select_best_matches(slots, _generate_match_candidates(slots))
    edited = (
        slots.select(*POSITION_COLUMNS, "slot")
        .join(matches, "slot", "left")
        .drop("slot")
    )
    ids, fixed_ids = _split_movable_ids(ids, slots)
    previous = ids.selectExpr(*SHEET_COLUMNS, "source_row AS previous_row", "id")
    unedited = ids.select(*POSITION_COLUMNS).join(slots, list(POSITION_COLUMNS), "anti")
    current = union_by_name(
        [edited, unedited.withColumn("previous_row", F.expr("source_row"))]
    )

    # Key new rows by their negated row number so that those in one sheet do not share a null key.
    current = materialize(
        current.selectExpr("*", "coalesce(previous_row, -source_row) AS origin"), "now"
    )
    existing_ids = previous.withColumnRenamed("previous_row", "origin")
    splits = sample_split_points(ids, POSITION_COLUMNS)
    current = assign_fact_ids(
        existing_ids,
        current,
        [*SHEET_COLUMNS, "origin"],
        POSITION_COLUMNS,
        splits=splits,
    ).rows
    removed = previous.join(current, "id", "anti")
    fixed_ids = fixed_ids.withColumn("previous_row", F.expr("source_row"))
    return union_by_name([current, removed, fixed_ids]).selectExpr(
        "id", *POSITION_COLUMNS, "previous_row", _MOVEMENT_EXPR
    )


def _split_movable_ids(ids: DataFrame, slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ids into those that may be reassigned and those that keep their row.

    Besides edited rows, the first group includes duplicate positions, rows whose key could collide
    with that of a new row, and the maximum id, from which new ids continue.
    """
    movable_parts = [
        slots,
        find_repeated_keys(ids, POSITION_COLUMNS),
        ids.filter("(source_row > 0) IS NOT TRUE"),
        slots.filter("source_row < 0").withColumn("source_row", F.expr("-source_row")),
        ids.orderBy(F.desc("id")).limit(1),
    ]
    positions = materialize(
        union_by_name(df.select(*POSITION_COLUMNS) for df in movable_parts), "positions"
    )
    movable_ids, fixed_ids = split_by_bloom_filter(ids, positions)
    return materialize(movable_ids, "unsettled"), fixed_ids


def load_resent_sheets(warehouse: Warehouse, clean: DataFrame) -> Release:
    """Load newer versions of complete specimen sheets, preserving tree ids.

    First, the stored trees of those sheets are moved to their current rows, and the moves are
    recorded in ``tree_movements``. A tree removed from its sheet stays in the store with a null
    ``origin_row``. Then the sheets are loaded as usual. Both steps are safe to rerun.
    """
    with scratch_scope(warehouse.spark):
        # Both steps read the sheets several times, so materialize them to avoid reparsing.
        clean = materialize(clean, "resent")
        run_load(warehouse, partial(_build_realignment_changes, clean=clean))
        return load_records(warehouse, {SPECIMENS: clean})


def _build_realignment_changes(stored: Release, clean: DataFrame) -> Changes:
    store = stored.warehouse.release(stored.number)
    sheets = (
        clean.select(*SHEET_COLUMNS)
        .distinct()
        .toDF(*ORIGIN_COLUMNS[:2])
        .withColumn("resent", F.lit(True))
    )
    occurrences = store.tables["occurrence"].near(sheets)
    occurrences = occurrences.filter(
        f"origin_source = '{SPECIMENS.source}' AND {HAS_ORIGIN}"
    )
    occurrences = lookup(
        split_by_bloom_filter(occurrences, sheets.drop("resent")).candidates,
        sheets,
        ORIGIN_COLUMNS[:2],
        ["id"],
    )
    occurrences = materialize(occurrences.filter("resent").drop("resent"), "own")
    trees = occurrences.select("id", *ORIGIN_COLUMNS).toDF("id", *POSITION_COLUMNS)
    details = split_by_bloom_filter(
        store.tables["occurrence_arboretum"].near(occurrences), occurrences.select("id")
    ).candidates
    previous = occurrences.select("id", "id_species", *ORIGIN_COLUMNS).toDF(
        "id", "id_species", *POSITION_COLUMNS
    )
    previous = tree_view(store, materialize(previous.join(details, "id"), "trees"))

    def normalize_and_pack(df: DataFrame, struct_name: str) -> DataFrame:
        # The store keeps neither the raw name nor the raw family, and suffixes local labels with their row.
        name_parts = "genus, substring_index(epithet, ' [', 1), infraspecific, author"
        normalized_exprs = {
            "name_normalized": f"concat_ws(' ', {name_parts})",
            "family": "string(NULL)",
        }
        return _pack_match_columns(
            with_expressions(df, **normalized_exprs), struct_name
        )

    slots = normalize_and_pack(clean, "after").join(
        normalize_and_pack(previous, "before"), list(POSITION_COLUMNS), "full"
    )
    slots = _number_slots(slots, sample_split_points(clean, POSITION_COLUMNS))
    current = slots.select(*POSITION_COLUMNS, "slot").join(
        _select_best_matches(slots, _generate_match_candidates(slots)), "slot"
    )
    trees = trees.withColumnRenamed("source_row", "previous_row")
    movements = trees.join(current, [*SHEET_COLUMNS, "previous_row"], "left")
    movements = materialize(
        movements.select("id", "previous_row", "source_row"), "movements"
    )
    realigned = occurrences.join(movements, "id").withColumn(
        "origin_row", F.col("source_row")
    )
    movement_changes = Changes(replace={"tree_movements": movements})
    return movement_changes | build_upsert_changes(
        stored, {"occurrence": realigned.select(*occurrences.columns)}
    )


def resent_trees_view(store: Tables, resent: DataFrame) -> DataFrame:
    """Return the trees of loaded resent sheets, with the same schema as `realign_shifted_rows`."""
    occurrences = store["occurrence"].filter(f"origin_source = '{SPECIMENS.source}'")
    sheets = resent.select(*SHEET_COLUMNS).distinct().withColumn("resent", F.lit(True))
    occurrences = split_by_bloom_filter(
        occurrences.select("id", *ORIGIN_COLUMNS).toDF("id", *POSITION_COLUMNS),
        sheets.drop("resent"),
    ).candidates
    trees = lookup(occurrences, sheets, SHEET_COLUMNS, ["id"])
    trees = trees.filter("resent").join(
        store["tree_movements"].drop("source_row"), "id", "left"
    )
    return trees.selectExpr("id", *POSITION_COLUMNS, "previous_row", _MOVEMENT_EXPR)


def _pack_match_columns(clean: DataFrame, struct_name: str) -> DataFrame:
    clean = clean.withColumn("name_normalized", F.expr("nullif(name_normalized, '')"))
    return clean.select(*POSITION_COLUMNS, F.struct(*_MATCH_WEIGHTS).alias(struct_name))


def _number_slots(slots: DataFrame, splits: Sequence[Record]) -> DataFrame:
    return prefix_scan(
        slots,
        POSITION_COLUMNS,
        {"slot": RunningAggregate("sum", F.lit(1))},
        splits=splits,
        keep=True,
    ).rows


def _build_edited_slots(staged: DataFrame, edits: DataFrame) -> DataFrame:
    """Number the edited positions as ``slot``, with cleaned ``before`` and ``after`` structs."""
    after = materialize(get_latest_edits(edits), "edits")
    edited_positions = after.select(*POSITION_COLUMNS)
    before = clean_specimens(
        split_by_bloom_filter(staged, edited_positions).candidates.join(
            edited_positions, list(POSITION_COLUMNS), "semi"
        )
    )
    slots = _pack_match_columns(clean_specimens(after), "after")
    slots = slots.join(
        _pack_match_columns(before, "before"), list(POSITION_COLUMNS), "left"
    )
    return _number_slots(slots, sample_split_points(after, POSITION_COLUMNS))


def _generate_match_candidates(slots: DataFrame) -> DataFrame:
    """Generate ``old_slot`` candidates from values unique on both sides and neighbour shifts."""
    blocking_keys = ", ".join(
        f"struct('{side}' AS side, '{key_name}' AS clue,"
        f" if({key_expr} IS NULL, NULL, xxhash64({key_expr})) AS code)"
        for side in ("before", "after")
        for key_name, key_expr in (
            ("row", side),
            ("tag", f"{side}.registration_number"),
            ("name", f"{side}.name_normalized"),
        )
    )
    unique_matches = (
        slots.selectExpr(*SHEET_COLUMNS, "slot", f"inline(array({blocking_keys}))")
        .filter("code IS NOT NULL")
        .groupBy(*SHEET_COLUMNS, "clue", "code")
        .agg(
            F.expr("count(1) AS n"),
            F.expr("max(if(side = 'after', slot, NULL)) AS slot"),
            F.expr("max(if(side = 'before', slot, NULL)) AS old_slot"),
        )
        .filter("n = 2 AND slot IS NOT NULL AND old_slot IS NOT NULL")
    )
    anchors = unique_matches.groupBy("slot").agg(
        F.expr("collect_list(old_slot) AS proposed"),
        F.expr("min(if(clue = 'name', NULL, slot - old_slot)) AS shift"),
    )
    rows = slots.select(*SHEET_COLUMNS, "slot").join(anchors, "slot", "left")
    forward_fill = {"shift": RunningAggregate("last", F.expr("shift"), per_group=True)}
    splits = sample_split_points(slots, [*SHEET_COLUMNS, "slot"])
    rows = prefix_scan(
        rows, ["slot"], forward_fill, group=SHEET_COLUMNS, splits=splits, keep=True
    ).rows
    rows = rows.withColumn("in_step", F.expr("slot - coalesce(shift, 0)"))
    candidates_expr = (
        "array_union(array(in_step, in_step - 1, slot), coalesce(proposed, array()))"
    )
    return rows.selectExpr("slot", "in_step", f"explode({candidates_expr}) AS old_slot")


def _select_best_matches(slots: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select the top-scoring old row per new row, then keep the best of those pairs per old row.

    A move must reach the minimum match score. Otherwise, the row is assumed to be edited in place.
    """
    old_rows = slots.filter("before IS NOT NULL").selectExpr(
        *SHEET_COLUMNS, "slot AS old_slot", "source_row AS previous_row", "before"
    )
    new_rows = slots.filter("after IS NOT NULL").select(*SHEET_COLUMNS, "slot", "after")
    pairs = candidates.join(new_rows, "slot").join(
        old_rows, [*SHEET_COLUMNS, "old_slot"]
    )
    score_terms = [
        f"if(before.{column} = after.{column}, {weight}, 0)"
        for column, weight in _MATCH_WEIGHTS.items()
    ]
    score_terms.append(f"if(old_slot = in_step, {_NEIGHBOUR_SHIFT_WEIGHT}, 0)")
    score_terms.append(f"if(before <=> after, {_MIN_MATCH_SCORE}, 0)")
    scored = pairs.selectExpr(
        "slot", "old_slot", "previous_row", f"{' + '.join(score_terms)} AS score"
    )
    eligible = scored.filter(f"score >= {_MIN_MATCH_SCORE} OR old_slot = slot")
    best_per_slot = latest_per_key(eligible, ["slot"], ["score", "old_slot"])
    return latest_per_key(best_per_slot, ["old_slot"], ["score", "slot"]).select(
        "slot", "previous_row"
    )
