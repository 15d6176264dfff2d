"""Constraint checks implemented as queries, since Parquet does not enforce constraints.

Each audit reports one summary row per check, including checks that pass, and the violating rows.
Checks are stacked so that each table is scanned once, and keys are aggregated before the shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from leafledger.frames import Tables, quoted, union_by_name
from leafledger.functions.text import is_token, trim
from leafledger.operators.joins import lookup, prefilter_by_keys

_PACKED_SLOT = "bigint_0"
_ROLES = ("keys", "links", "taken")


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``table.column`` must exist in ``parent.parent_column``."""

    name: str
    table: str
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class UniqueKey:
    """Rows matching ``scope`` must be unique on ``columns``, which may be SQL expressions.

    Comparison is null-safe. A ``primary`` key must also be non-null.
    """

    name: str
    table: str
    columns: Sequence[str]
    scope: str = "true"
    primary: bool = False


@dataclass(frozen=True)
class RowRule:
    """Rows of ``table`` matching ``scope`` must satisfy ``condition``; null is a violation."""

    name: str
    table: str
    condition: Column | str
    scope: Column | str = "true"


Constraint = ForeignKey | UniqueKey


class ConstraintViolation(ValueError):
    """Raised when tables about to be published violate a key constraint."""


def audit_foreign_keys(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the orphan rows and distinct missing parent ids for each foreign key."""
    key_types = {
        tables[fk.table].schema[fk.column].dataType.simpleString()
        for fk in foreign_keys
    }
    key_type = key_types.pop() if len(key_types) == 1 else "string"
    structs_by_table = defaultdict(list)
    for i, fk in enumerate(foreign_keys):
        sides = (fk.table, fk.column, 1), (fk.parent, fk.parent_column, 0)
        for table, column, n_links in sides:
            key_expr = f"CAST({quoted(column)} AS {key_type}) AS key"
            structs_by_table[table].append(
                f"struct({i} AS check_no, {key_expr}, {n_links} AS n_links)"
            )
    key_counts_df = (
        _stack_entries(tables, structs_by_table)
        .filter("key IS NOT NULL")
        .groupBy("check_no", "key")
        .agg(F.expr("sum(n_links) AS n_links"), F.expr("min(n_links) > 0 AS missing"))
    )
    return _summarize_checks(
        key_counts_df,
        [fk.name for fk in foreign_keys],
        "relation",
        "coalesce(sum(n_links), 0) AS n_checked",
        "sum(if(missing, n_links, 0)) AS n_orphans",
        "count_if(missing) AS n_missing_ids",
        "min(if(missing, key, NULL)) AS first_missing_id",
    )


def orphan_rows(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the rows whose foreign key has no matching parent row."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_df = tables[fk.table].dropna(subset=[fk.column])
        parent_df = tables[fk.parent].selectExpr(
            f"{quoted(fk.parent_column)} AS {quoted(fk.column)}", "true AS _found"
        )
        joined_df = lookup(
            child_df, parent_df.distinct(), [fk.column], child_df.columns
        )
        return _format_violations(
            joined_df.filter("_found IS NULL"), F.lit(fk.name), child_df.columns
        )

    return union_by_name(map(find_orphans, foreign_keys))


def audit_unique_keys(tables: Tables, keys: Sequence[UniqueKey]) -> DataFrame:
    """Count the duplicated values, extra rows and null primary keys for each unique key."""
    # Keys with different schemas share one aggregation via typed slots: bigint_0, string_0, ...
    slot_maps = [_slots(tables[key.table], key.columns) for key in keys]
    slots = list(dict.fromkeys(slot for slot_map in slot_maps for slot in slot_map))
    structs_by_table = defaultdict(list)
    for i, (key, slot_map) in enumerate(zip(keys, slot_maps, strict=True)):
        slot_fields = ", ".join(
            f"{slot_map.get(slot, 'NULL')} AS {quoted(slot)}" for slot in slots
        )
        check_fields = f"if({key.scope}, {i}, NULL) AS check_no, {_null_key_condition(key)} AS has_null"
        structs_by_table[key.table].append(f"struct({check_fields}, {slot_fields})")
    key_values_df = _stack_entries(tables, structs_by_table).filter(
        "check_no IS NOT NULL"
    )
    return _summarize_checks(
        key_values_df.groupBy("check_no", "has_null", *map(quoted, slots)).count(),
        [key.name for key in keys],
        "check_name",
        "coalesce(sum(count), 0) AS n_checked",
        "count_if(count > 1) AS n_repeated_keys",
        "coalesce(sum(count - 1), 0) AS n_extra_rows",
        "sum(if(has_null, count, 0)) AS n_null_keys",
    )


def _slots(df: DataFrame, expressions: Sequence[str]) -> dict[str, str]:
    are_column_names = all(expression in df.columns for expression in expressions)
    fields = (
        [df.schema[n] for n in expressions]
        if are_column_names
        else df.selectExpr(*expressions).schema
    )
    type_counts: Counter[str] = Counter()
    slot_map = {}
    for expression, field in zip(expressions, fields, strict=True):
        type_name = field.dataType.simpleString()
        slot_map[f"{type_name}_{type_counts[type_name]}"] = expression
        type_counts[type_name] += 1
    return slot_map


def _null_key_condition(key: UniqueKey) -> str:
    return (
        " OR ".join(f"isnull({column})" for column in key.columns)
        if key.primary
        else "false"
    )


def duplicate_rows(tables: Tables, keys: Sequence[UniqueKey]) -> DataFrame:
    """Return the rows that have a duplicate key or a null in their primary key."""

    def find_duplicates(key: UniqueKey) -> DataFrame:
        table_df = tables[key.table]
        key_columns = {
            f"_key_{i}": F.expr(column) for i, column in enumerate(key.columns)
        }
        keyed_df = table_df.filter(key.scope).withColumns(key_columns)
        duplicate_keys_df = (
            keyed_df.groupBy(*key_columns)
            .agg(F.expr("count(1) > 1 AS _repeats"))
            .filter("_repeats")
        )
        keyed_df = lookup(
            keyed_df, duplicate_keys_df, list(key_columns), table_df.columns
        )
        return _format_violations(
            keyed_df.filter(f"_repeats OR {_null_key_condition(key)}"),
            F.lit(key.name),
            table_df.columns,
        )

    return union_by_name(map(find_duplicates, keys))


def audit_constraints(tables: Tables, constraints: Sequence[Constraint]) -> DataFrame:
    """Count ``n_violations`` per unique or foreign key: extra rows, null keys and missing ids."""
    names = [key.name for key in constraints]
    violations_df = _count_violations(tables, constraints, {})
    return _summarize_checks(
        violations_df, names, "check_name", "coalesce(sum(n), 0) AS n_violations"
    )


def _count_violations(
    tables: Tables, constraints: Sequence[Constraint], existing_tables: Tables
) -> DataFrame:
    """Return partial violation counts ``n``, with multiple rows per ``check_no``.

    This is the fast pre-publish check. The first integer column of each key is encoded as one bit
    of a 64-bit bitmap, so tasks shuffle about one row per 64 dense ids.
    """
    checks = list(enumerate(constraints))
    input_groups = [
        (
            tables,
            [
                spec
                for check in checks
                for spec in _build_check_inputs(*check)
                if spec.table in tables
            ],
        ),
        (
            existing_tables,
            [
                spec
                for spec in starmap(_existing_rows_input, checks)
                if spec.table in existing_tables
            ],
        ),
    ]
    slot_maps = {
        spec: _slots(dfs[spec.table], spec.columns)
        for dfs, specs in input_groups
        for spec in specs
    }
    slots = list(
        dict.fromkeys(slot for slot_map in slot_maps.values() for slot in slot_map)
    )
    bitmap_key = ["check_no", *map(quoted, slots)]

    def encode_bitmaps(dfs: Tables, specs: Sequence[_CheckInput]) -> DataFrame:
        structs_by_table = defaultdict(list)
        for spec in specs:
            id_expr = slot_maps[spec].get(_PACKED_SLOT, "0L")
            bitmask = f"shiftleft(1L, int(coalesce({id_expr}, 0) & 63))"
            slot_exprs = slot_maps[spec] | {_PACKED_SLOT: f"shiftright({id_expr}, 6)"}
            fields = [
                f"if({spec.scope}, {spec.check_no}, NULL) AS check_no",
                *(
                    f"{slot_exprs.get(slot, 'NULL')} AS {quoted(slot)}"
                    for slot in slots
                ),
                *(
                    f"{bitmask if role == spec.role else '0L'} AS {role}"
                    for role in _ROLES
                ),
                f"{spec.weight} AS weight",
            ]
            structs_by_table[spec.table].append(f"struct({', '.join(fields)})")
        return _stack_entries(dfs, structs_by_table).filter("check_no IS NOT NULL")

    bitmaps_df, *existing_dfs = (
        encode_bitmaps(dfs, specs) for dfs, specs in input_groups if specs
    )
    bitmaps_df = union_by_name(
        [
            bitmaps_df,
            *(
                prefilter_by_keys(df, bitmaps_df.select(*bitmap_key))
                for df in existing_dfs
            ),
        ]
    )
    n_unique_violations = (
        "greatest(0, sum(weight) - bit_count(bit_or(keys) & ~bit_or(taken)))"
    )
    n_missing_ids = "bit_count(bit_or(links) & ~bit_or(keys))"
    return bitmaps_df.groupBy(*bitmap_key).agg(
        F.expr(f"{n_unique_violations} + {n_missing_ids} AS n")
    )


class _CheckInput(NamedTuple):
    """The key values that one table contributes to a check.

    The total ``weight`` allowed per key is 1, or 0 if the key already exists (role ``taken``).
    """

    check_no: int
    table: str
    columns: tuple[str, ...]
    scope: str
    role: str = "keys"
    weight: str = "0"


def _build_check_inputs(check_no: int, key: Constraint) -> list[_CheckInput]:
    if isinstance(key, UniqueKey):
        weight = f"1 + int({_null_key_condition(key)})"
        return [
            _CheckInput(
                check_no, key.table, tuple(key.columns), key.scope, weight=weight
            )
        ]
    child_input = _CheckInput(
        check_no, key.table, (key.column,), f"{key.column} IS NOT NULL", "links"
    )
    return [child_input, _existing_rows_input(check_no, key)]


def _existing_rows_input(check_no: int, key: Constraint) -> _CheckInput:
    if isinstance(key, UniqueKey):
        return _CheckInput(check_no, key.table, tuple(key.columns), key.scope, "taken")
    return _CheckInput(
        check_no, key.parent, (key.parent_column,), f"{key.parent_column} IS NOT NULL"
    )


def enforce_constraints(
    tables: Tables,
    constraints: Sequence[Constraint],
    existing_tables: Tables | None = None,
) -> None:
    """Raise `ConstraintViolation` listing the violated constraints, if there are any.

    ``existing_tables`` holds additional rows that are not validated themselves. Rows in ``tables``
    may reference them but must not duplicate their keys.
    """
    if not constraints:
        return
    observation = Observation()
    names = (key.name for key in constraints)
    metrics = (
        F.expr(f"sum(if(check_no = {i}, n, 0))").alias(name)
        for i, name in enumerate(names)
    )
    violations_df = _count_violations(
        tables, constraints, existing_tables or {}
    ).filter("n > 0")
    violations_df.observe(observation, *metrics).write.format("noop").mode(
        "append"
    ).save()
    if failures := sorted(f"{name} ({n})" for name, n in observation.get.items() if n):
        raise ConstraintViolation(f"Broken constraints: {', '.join(failures)}")


def audit_row_rules(tables: Tables, rules: Sequence[RowRule]) -> DataFrame:
    """Count the in-scope rows and the violations for each rule."""
    summary_dfs = []
    for table, table_rules in _group_rules_by_table(rules).items():
        counts = (
            F.struct(
                F.lit(rule.name).alias("rule_name"),
                F.count_if(_to_condition(rule.scope)).alias("n_checked"),
                F.count_if(_violates_rule(rule)).alias("n_violations"),
            )
            for rule in table_rules
        )
        summary_dfs.append(
            tables[table].agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
        )
    return union_by_name(summary_dfs)


def rule_breaking_rows(tables: Tables, rules: Sequence[RowRule]) -> DataFrame:
    """Return each violating row once per rule it violates."""
    violation_dfs = []
    for table, table_rules in _group_rules_by_table(rules).items():
        violated_rules = F.array(
            *(F.when(_violates_rule(rule), rule.name) for rule in table_rules)
        )
        invalid_df = (
            tables[table]
            .withColumn("_rule", F.explode(violated_rules))
            .filter("_rule IS NOT NULL")
        )
        violation_dfs.append(
            _format_violations(invalid_df, invalid_df["_rule"], tables[table].columns)
        )
    return union_by_name(violation_dfs)


def build_placeholder_rules(tables: Tables, tokens: Sequence[str]) -> list[RowRule]:
    """Build a rule named 'table.column' for each string column that rejects placeholder values.

    Matching ignores case and surrounding whitespace.
    """
    # Lowercasing never shortens a string, so longer values can pass without being lowercased.
    max_token_length = max((len(token.lower()) for token in tokens), default=0)
    return [
        RowRule(
            f"{table}.{name}",
            table,
            (F.length(trim(name)) > max_token_length)
            | ~is_token(trim(name), tokens, ignore_case=True),
            scope=F.isnotnull(df[name]),
        )
        for table, df in tables.items()
        for name, dtype in df.dtypes
        if dtype == "string"
    ]


def audit_placeholders(tables: Tables, tokens: Sequence[str]) -> DataFrame:
    """Count the placeholder values used instead of null in each string column."""
    return audit_row_rules(tables, build_placeholder_rules(tables, tokens)).selectExpr(
        "substring_index(rule_name, '.', 1) AS table_name",
        "substr(rule_name, instr(rule_name, '.') + 1) AS column_name",
        "n_checked AS n_filled",
        "n_violations AS n_placeholders",
    )


SUBTYPE_CHECKS = ("no_satellite", "both_satellites", "wrong_satellite")


def find_subtype_violations(
    base: DataFrame, subtype_tables: Tables, expected_subtype: Column
) -> DataFrame:
    """Return ``check_name`` and ``id`` for base rows with no, multiple or the wrong subtype.

    ``subtype_tables`` maps each subtype to its table. ``expected_subtype`` is the subtype a base
    row requires, or null if any is allowed. Subtype rows without a base row are ignored.
    """
    dfs = [
        base.select(
            "id",
            F.lit(True).alias("is_base"),
            _subtype_index(expected_subtype, list(subtype_tables)),
        )
    ]
    dfs += [
        df.selectExpr("id", f"{i} AS found")
        for i, df in enumerate(subtype_tables.values(), 1)
    ]
    no_subtype, multiple_subtypes, wrong_subtype = SUBTYPE_CHECKS
    failed_check = F.expr(
        f"""CASE WHEN count(is_base) = 0 THEN NULL
                 WHEN count(found) = 0 THEN '{no_subtype}'
                 WHEN min(found) <> max(found) THEN '{multiple_subtypes}'
                 WHEN min(found) <> min(wanted) THEN '{wrong_subtype}' END AS check_name"""
    )
    checked_df = union_by_name(dfs).groupBy("id").agg(failed_check)
    return checked_df.dropna(subset="check_name").select("check_name", "id")


def _subtype_index(subtype: Column, subtype_names: Sequence[str]) -> Column:
    return F.array_position(F.lit(subtype_names), subtype).alias("wanted")


def audit_subtype_exclusive(violations_df: DataFrame) -> DataFrame:
    """Count the rows from `find_subtype_violations` per check, with the lowest violating id."""
    check_no = (
        F.array_position(F.lit(list(SUBTYPE_CHECKS)), violations_df["check_name"]) - 1
    )
    return _summarize_checks(
        violations_df.select(check_no.cast("int").alias("check_no"), "id"),
        SUBTYPE_CHECKS,
        "check_name",
        "count(id) AS n_violations",
        "min(id) AS first_id",
    )


def _stack_entries(
    tables: Tables, structs_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    return union_by_name(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )


def _summarize_checks(
    df: DataFrame, names: Sequence[str], name_column: str, *agg_exprs: str
) -> DataFrame:
    """Aggregate by ``check_no``, adding a null row per check so that empty checks still appear."""
    checks_df = df.sparkSession.range(0, len(names), 1, 1).selectExpr(
        "int(id) AS check_no"
    )
    summary_df = (
        union_by_name([df, checks_df]).groupBy("check_no").agg(*map(F.expr, agg_exprs))
    )
    check_name = F.get(F.split(F.lit("\n".join(names)), "\n"), "check_no")
    return summary_df.select(check_name.alias(name_column), *summary_df.columns[1:])


def _format_violations(
    df: DataFrame, check_name: Column, columns: Sequence[str]
) -> DataFrame:
    """Project rows to a common schema: ``check_name`` and the full ``record`` as JSON."""
    record = F.expr(f"to_json(struct({quoted(*columns)})) AS record")
    return df.select(check_name.alias("check_name"), record)


def _group_rules_by_table(rules: Sequence[RowRule]) -> dict[str, list[RowRule]]:
    rules_by_table = defaultdict(list)
    for rule in rules:
        rules_by_table[rule.table].append(rule)
    return rules_by_table


def _to_condition(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def _violates_rule(rule: RowRule) -> Column:
    return _to_condition(rule.scope) & ~F.coalesce(
        _to_condition(rule.condition), F.lit(False)
    )
