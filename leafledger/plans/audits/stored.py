"""Constraints on stored tables, and reconciliation of the legacy database with current sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, union_with_tag
from leafledger.functions.codes import lookup_value
from leafledger.functions.text import WHITESPACE_CHAR_CLASS, is_token, trim
from leafledger.model import vocabulary as words
from leafledger.model.columns import ORIGIN_COLUMNS, POSITION_COLUMNS
from leafledger.model.store import CORE_TABLES, HAS_ORIGIN, clean_table, get_constraints
from leafledger.operators import constraints
from leafledger.operators.compare import diff_tables
from leafledger.operators.constraints import ForeignKey, RowRule, UniqueKey
from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys
from leafledger.operators.names import QUALIFIER, parse_taxon_names, split_epithets
from leafledger.runtime import repartition_small_input
from leafledger.sources.legacy import SUBTYPES

PARSE_STATUSES = ("ok", "genus_only", "morphospecies", "unparseable", "total_row")

_LEGACY_ORIGIN = ("origin_file", "coalesce(origin_sheet, '')", "origin_row")
_IS_BRYOPHYTE = f"basis_of_record = '{words.PRESERVED_SPECIMEN}'"

# Foreign keys on the per-entity tables split out of the legacy dump.
LEGACY_RELATIONS = (
    ForeignKey("family_phylum", "family", "id_phylum", "phylum"),
    ForeignKey("genus_family", "genus", "id_family", "family"),
    ForeignKey("species_genus", "species", "id_genus", "genus"),
    ForeignKey("species_author", "species", "id_author", "author"),
    ForeignKey("occurrence_species", "occurrence", "id_species", "species"),
    ForeignKey("bryophyte_occurrence", "occurrence_bryophyte", "id", "occurrence"),
    ForeignKey("arboretum_occurrence", "occurrence_arboretum", "id", "occurrence"),
)

# Unique keys on the three tables of the legacy dump.
LEGACY_KEYS = (
    UniqueKey("taxon_id", "stored_taxa", ["taxon_rank", "id"], primary=True),
    UniqueKey(
        "species_key",
        "stored_taxa",
        ["id_parent", "name", "infraspecific", "id_author"],
        scope="taxon_rank = 'species'",
    ),
    UniqueKey("author_name", "stored_taxa", ["name"], scope="taxon_rank = 'author'"),
    UniqueKey("occurrence_id", "stored_occurrences", ["id"], primary=True),
    UniqueKey(
        "occurrence_origin", "stored_occurrences", _LEGACY_ORIGIN, scope=HAS_ORIGIN
    ),
    UniqueKey("satellite_id", "stored_satellites", ["id", "subtype"], primary=True),
)


def build_row_rules() -> list[RowRule]:
    """Build the validation rules for stored ``species`` and ``occurrence``, and ``clean`` rows."""
    has_epithet = "epithet IS NOT NULL"
    is_sp = is_token(trim("epithet"), ["sp", "sp."], ignore_case=True)
    is_qualified = F.rlike(
        "epithet", F.lit(rf"\A(?:{QUALIFIER})\.?(?:[{WHITESPACE_CHAR_CLASS}]|\z)")
    )
    return [
        RowRule("epithet_not_sp", "species", ~is_sp, has_epithet),
        RowRule("epithet_without_qualifier", "species", ~is_qualified, has_epithet),
        RowRule(
            "bryophyte_has_no_sheet",
            "occurrence",
            "origin_sheet IS NULL",
            _IS_BRYOPHYTE,
        ),
        RowRule(
            "bryophyte_has_species",
            "occurrence",
            "id_species IS NOT NULL",
            _IS_BRYOPHYTE,
        ),
        RowRule("status_known", "clean", f"parse_status IN {PARSE_STATUSES}"),
        RowRule(
            "unparseable_flagged",
            "clean",
            "needs_review",
            "parse_status = 'unparseable'",
        ),
        RowRule(
            "total_not_flagged",
            "clean",
            "NOT needs_review",
            "parse_status = 'total_row'",
        ),
    ]


def find_misfiled_occurrences(store: Tables) -> DataFrame:
    """Find occurrences that do not have exactly the subtype row their basis of record requires."""
    subtype_by_basis = {
        words.PRESERVED_SPECIMEN: "bryophyte",
        words.LIVING_SPECIMEN: "arboretum",
    }
    subtype_tables = {subtype: store[f"occurrence_{subtype}"] for subtype in SUBTYPES}
    expected = lookup_value("basis_of_record", subtype_by_basis)
    return constraints.find_subtype_violations(
        store["occurrence"], subtype_tables, expected
    )


def audit_store(store: Tables) -> DataFrame:
    """Run every audit on an integrated store: ``n_violations`` by ``audit`` and ``check_name``."""
    core_tables = {name: store[name] for name in CORE_TABLES}
    columns = [*POSITION_COLUMNS, "parse_status", "needs_review"]
    clean = union_by_name(
        store[clean_table(source)].select(columns)
        for source in ("citations", "specimens")
    )
    is_traceable = " AND ".join(f"{name} IS NOT NULL" for name in POSITION_COLUMNS)
    rules = [
        *build_row_rules(),
        RowRule("flagged_row_is_traceable", "clean", is_traceable, "needs_review"),
        RowRule(
            "citation_has_sheet", "bibliographic_citation", "origin_sheet IS NOT NULL"
        ),
    ]
    text_tables = core_tables | {
        clean_table("bryophytes"): store[clean_table("bryophytes")]
    }
    placeholder_rules = constraints.build_placeholder_rules(
        text_tables, words.PLACEHOLDERS
    )
    reports = {
        "keys": constraints.audit_constraints(
            core_tables, get_constraints(core_tables)
        ),
        "subtypes": constraints.audit_subtype_exclusive(
            find_misfiled_occurrences(core_tables)
        ),
        "placeholders": constraints.audit_row_rules(text_tables, placeholder_rules),
        "rules": constraints.audit_row_rules(core_tables | {"clean": clean}, rules),
    }
    renamed = {
        audit: df.withColumnRenamed("rule_name", "check_name")
        for audit, df in reports.items()
    }
    return union_with_tag(renamed, "audit").select(
        "audit", "check_name", "n_violations"
    )


def audit_stored_against_clean(
    occurrences: DataFrame, specimens: DataFrame, bryophytes: DataFrame
) -> DataFrame:
    """Compare unidentified trees and bryophyte qualifiers between a database and staged rows.

    Only source files present on both sides are compared.
    """
    origin_exprs = [
        f"{name} AS {origin}"
        for name, origin in zip(POSITION_COLUMNS, ORIGIN_COLUMNS, strict=True)
    ]
    unparseable = parse_taxon_names(
        repartition_small_input(specimens, POSITION_COLUMNS)
    ).filter("parse_status = 'unparseable'")
    unidentified = occurrences.filter("id_species IS NULL")

    qualifier_columns = ["origin_file", "origin_row", "identification_qualifier"]
    staged_qualifiers = split_epithets(bryophytes).selectExpr(
        *origin_exprs, "identification_qualifier"
    )
    qualified = [
        df.filter("identification_qualifier IS NOT NULL").select(qualifier_columns)
        for df in (staged_qualifiers, occurrences.filter(_IS_BRYOPHYTE))
    ]

    def find_mismatches(
        clean: DataFrame, stored: DataFrame, staged: DataFrame
    ) -> DataFrame:
        files = staged.selectExpr(
            "source_file AS origin_file", "true AS in_both"
        ).distinct()
        files = files.join(occurrences.select("origin_file").distinct(), "origin_file")
        diff = diff_tables(clean, stored, ("clean_only", "stored_only"), as_sets=True)
        return lookup(diff, files, ["origin_file"], ["origin_row"]).filter("in_both")

    checks = {
        "unidentified": find_mismatches(
            unparseable.selectExpr(origin_exprs),
            unidentified.select(*ORIGIN_COLUMNS),
            specimens,
        ),
        "qualifier": find_mismatches(*qualified, bryophytes),
    }
    columns = ["check_name", *ORIGIN_COLUMNS, "identification_qualifier", "side"]
    return union_with_tag(checks, "check_name").select(columns)


def stale_occurrences(
    occurrences: DataFrame, specimens: DataFrame, bryophytes: DataFrame
) -> DataFrame:
    """List the stored records whose source row is no longer staged: 'row_gone' or 'file_gone'."""
    # A stored record without a sheet name is a bryophyte, so a staged specimen from an unnamed
    # sheet gets a null join key and matches no record.
    staged = union_by_name(
        [
            bryophytes.selectExpr("source_file", "'' AS sheet", "source_row"),
            specimens.selectExpr(
                "source_file", "nullif(source_sheet, '') AS sheet", "source_row"
            ),
        ]
    ).toDF("origin_file", "sheet", "origin_row")
    lookups = [
        Lookup(staged.withColumn("has_row", F.lit(True)), staged.columns),
        Lookup(
            staged.selectExpr("origin_file", "true AS has_file").distinct(),
            ["origin_file"],
        ),
    ]
    with_origin = occurrences.filter(HAS_ORIGIN).withColumn(
        "sheet", F.expr("coalesce(origin_sheet, '')")
    )
    stale = resolve_foreign_keys(with_origin, lookups, ["id"]).filter("has_row IS NULL")
    return stale.selectExpr(
        "id", *ORIGIN_COLUMNS, "if(has_file, 'row_gone', 'file_gone') AS reason"
    )
