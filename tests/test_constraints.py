"""Tests for constraint audits. Each gets known violations, so always reporting zero cannot pass."""

import json
import random

import pytest
from pyspark.sql import functions as F

from leafledger.model import store
from leafledger.model.vocabulary import PLACEHOLDERS
from leafledger.operators import constraints
from leafledger.operators.constraints import ForeignKey, RowRule, UniqueKey
from tests.support.tables import create_df, rows

FOREIGN_KEYS = [
    ForeignKey("broken", "child", "parent", "parent"),
    ForeignKey("unused", "none", "id", "parent"),
]
UNIQUE_KEYS = [
    UniqueKey("id", "child", ["id"], primary=True),
    UniqueKey("name", "child", ["parent", "coalesce(name, '')"], scope="parent > 1"),
    UniqueKey("sound", "none", ["id"]),
]


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, 1, " N/A"),
        (2, 9, None),
        (3, 9, ""),
        (3, 8, "NA"),
        (None, None, "x"),
    ]
    return {
        "parent": create_df(spark, "id bigint", [(1,), (1,), (2,)]),
        "child": create_df(spark, "id bigint, parent bigint, name string", child_rows),
        "none": create_df(spark, "id bigint", []),
    }


def collect_violations(violations_df):
    return [
        (check, json.loads(record).get("id")) for check, record in rows(violations_df)
    ]


def test_detects_foreign_key_violations(tables):
    report = constraints.audit_foreign_keys(tables, FOREIGN_KEYS)
    assert rows(report) == [("broken", 4, 3, 2, 8), ("unused", 0, 0, 0, None)]
    assert collect_violations(constraints.orphan_rows(tables, FOREIGN_KEYS)) == [
        ("broken", n) for n in (2, 3, 3)
    ]


def test_detects_unique_key_violations(tables):
    report = constraints.audit_unique_keys(tables, UNIQUE_KEYS)
    assert rows(report) == [
        ("id", 5, 1, 1, 1),
        ("name", 3, 1, 1, 0),
        ("sound", 0, 0, 0, 0),
    ]
    expected = [("id", 3), ("id", 3), ("id", None), ("name", 2), ("name", 3)]
    assert (
        collect_violations(constraints.duplicate_rows(tables, UNIQUE_KEYS)) == expected
    )


def test_enforcement_error_lists_every_violated_constraint(tables):
    with pytest.raises(
        constraints.ConstraintViolation, match=r"broken \(2\), id \(2\), name \(1\)$"
    ):
        constraints.enforce_constraints(tables, FOREIGN_KEYS + UNIQUE_KEYS)
    constraints.enforce_constraints(tables, [FOREIGN_KEYS[1], UNIQUE_KEYS[2]])


def test_bit_packing_ids_is_lossless(spark):
    rng = random.Random(5)
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    child_rows = [(rng.choice(ids), rng.choice([None, "a", "b"])) for _ in range(400)]
    parent_rows = [(n, "a") for n in rng.sample(ids, 150)]
    tables = {
        name: create_df(spark, "id bigint, code string", records)
        for name, records in (("c", child_rows), ("p", parent_rows))
    }
    keys = [
        UniqueKey("code", "c", ["code"]),
        ForeignKey("link", "c", "id", "p"),
        UniqueKey("pair", "c", ["code", "id"]),
        ForeignKey("text", "c", "code", "p", "code"),
    ]
    orphan_ids = {n for n, _ in child_rows} - {n for n, _ in parent_rows} - {None}
    expected = [
        ("code", 397),
        ("link", len(orphan_ids)),
        ("pair", 400 - len(set(child_rows))),
        ("text", 1),
    ]
    assert rows(constraints.audit_constraints(tables, keys)) == expected


def test_null_counts_as_rule_violation(tables):
    rules = [
        RowRule("small", "child", "id < 3"),
        RowRule("named", "child", F.isnotnull("name"), "id > 1"),
    ]
    assert rows(constraints.audit_row_rules(tables, rules)) == [
        ("named", 3, 1),
        ("small", 5, 3),
    ]
    expected = [("named", 2), ("small", 3), ("small", 3), ("small", None)]
    assert collect_violations(constraints.rule_breaking_rows(tables, rules)) == expected


def test_na_is_not_a_placeholder(tables):
    assert rows(constraints.audit_placeholders(tables, PLACEHOLDERS)) == [
        ("child", "name", 4, 2)
    ]


def test_detects_subtype_violations(spark):
    base_df = create_df(
        spark,
        "id int, kind string",
        [(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, None)],
    )
    subtype_dfs = {
        "a": create_df(spark, "id int", [(1,), (3,), (9,)]),
        "b": create_df(spark, "id int", [(3,), (4,), (5,)]),
    }
    violations_df = constraints.find_subtype_violations(
        base_df, subtype_dfs, base_df["kind"]
    )
    expected = [
        ("both_satellites", 1, 3),
        ("no_satellite", 1, 2),
        ("wrong_satellite", 1, 4),
    ]
    assert rows(constraints.audit_subtype_exclusive(violations_df)) == expected


def test_core_store_declares_tables_and_foreign_keys():
    core_foreign_keys = [
        key for key in store.FOREIGN_KEYS if key.table in store.CORE_TABLES
    ]
    assert (len(store.CORE_TABLES), len(core_foreign_keys)) == (18, 17)
    assert {key.parent for key in store.FOREIGN_KEYS} <= set(store.TABLES)
