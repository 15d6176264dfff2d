"""Repair the species table of a database that stored epithets without cleaning them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, with_expressions
from leafledger.functions.text import is_token, trim
from leafledger.model import vocabulary as words
from leafledger.model.columns import SPECIES_KEY
from leafledger.model.store import (
    FOREIGN_KEYS,
    PARTITION_KEYS,
    SPECIES,
    TABLES,
    get_constraints,
)
from leafledger.operators.cleanse import nullify_sentinels
from leafledger.operators.dimensions import to_dimension_table, latest_id_by_name
from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys
from leafledger.operators.names import strip_qualifiers
from leafledger.runtime import materialize
from leafledger.sources.warehouse import Changes

# Constraints on the species table, plus the foreign keys of the occurrence table.
REPAIRED_KEYS = [
    *get_constraints(["species"]),
    *(key for key in FOREIGN_KEYS if key.table == "occurrence"),
]

_EPITHET_PLACEHOLDERS = ("sp", "sp.", *words.PLACEHOLDERS)
_VALUES_STRUCT = f"struct({', '.join(TABLES['species'].names[1:])})"


def plan_repair(stored: Tables) -> DataFrame:
    """Return each species with repaired natural and foreign keys, ``old`` values and ``kept_id``.

    Qualifiers are stripped from the epithet, with the first saved as ``lost_qualifier``, and
    placeholder epithets become null. Species that then share a key are deduplicated to the highest
    id. A species with neither genus nor epithet has a null ``kept_id``.
    """
    species = stored["species"].withColumn("old", F.expr(_VALUES_STRUCT))
    species = strip_qualifiers(species, "lost_qualifier")
    species = nullify_sentinels(
        species, {"epithet": _EPITHET_PLACEHOLDERS}, ignore_case=True
    )
    parent_tables = [parent.table for parent in SPECIES.parents]

    def build_parent_lookup(table: str) -> Lookup:
        names = stored[table].selectExpr(
            f"id AS id_{table}", f"name AS {table}", f"id AS live_{table}"
        )
        return Lookup(names, [f"id_{table}"])

    species = resolve_foreign_keys(
        species, list(map(build_parent_lookup, parent_tables)), ["id"]
    )
    species = with_expressions(
        species, **{f"id_{table}": f"live_{table}" for table in parent_tables}
    )
    surviving_ids = latest_id_by_name(
        species.filter(SPECIES.is_named), SPECIES_KEY, "kept_id"
    )
    return materialize(lookup(species, surviving_ids, SPECIES_KEY, ["id"]), "repair")


def apply_repair(plan: DataFrame, occurrences: DataFrame) -> Changes:
    """Keep the surviving species, remap the occurrences and log repairs to ``species_repairs``.

    An occurrence with a null or placeholder qualifier inherits the one stripped from its species.
    """
    id_mapping = plan.selectExpr("id AS id_species", "kept_id", "lost_qualifier")
    qualifier = F.col("identification_qualifier")
    has_qualifier = ~is_token(trim(qualifier), words.PLACEHOLDERS, ignore_case=True)
    remapped = lookup(occurrences, id_mapping, ["id_species"], ["id"]).withColumns(
        {
            "id_species": F.col("kept_id"),
            "identification_qualifier": F.when(has_qualifier, qualifier).otherwise(
                F.col("lost_qualifier")
            ),
        }
    )
    repair_expr = f"""CASE WHEN kept_id IS NULL THEN 'removed' WHEN kept_id <> id THEN 'merged'
                      WHEN old <> {_VALUES_STRUCT} THEN 'changed' END AS repair"""
    repair_log = plan.selectExpr("id", "kept_id", repair_expr, "old.*").dropna(
        subset="repair"
    )
    return Changes(
        replace={
            "species": to_dimension_table(plan.filter("id = kept_id"), SPECIES),
            "occurrence": remapped.select(*occurrences.columns),
        },
        append={"species_repairs": repair_log},
        partition_by=PARTITION_KEYS,
    )


def repair_report(plan: DataFrame, store: Tables) -> DataFrame:
    """Report each species' repair outcome and the number of occurrences that now reference it."""
    counts = (
        store["occurrence"]
        .groupBy(F.col("id_species").alias("id"))
        .agg(
            F.expr("count(1) AS n_occurrences"),
            F.expr("count(identification_qualifier) AS n_qualified"),
        )
    )
    report = plan.select("id", "kept_id", *SPECIES_KEY).join(counts, "id", "left")
    return report.fillna(0, ["n_occurrences", "n_qualified"])
