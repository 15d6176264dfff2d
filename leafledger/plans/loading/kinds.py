"""Record kinds supported by the store. To add a source, define another `RecordKind`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import create_literal_df, with_expressions
from leafledger.functions.codes import lookup_value
from leafledger.functions.numbers import cast_strict_integer, truncate_strict
from leafledger.model import store
from leafledger.model import vocabulary as words
from leafledger.operators.cleanse import add_reject_reason
from leafledger.operators.dimensions import DimensionRegistry, enrich_dimension
from leafledger.operators.names import flag_reconcilable, parse_taxon_names
from leafledger.operators.tags import resolve_registration_tags
from leafledger.plans.cleaning.bryophytes import prepare_bryophyte_taxa, with_item_lists
from leafledger.plans.loading.changes import build_dimension_table
from leafledger.plans.loading.records import RecordKind
from leafledger.plans.loading.taxa import tree_taxa
from leafledger.runtime import coalesce_small_partitions

ARRAY_COLUMNS_BY_DIMENSION = {
    store.SUBSTRATE: "substrates",
    store.REMARK: "remark_items",
}

_NO_TAXON = f"NOT {store.SPECIES.is_named}"


def route_bryophytes(taxa_df: DataFrame) -> DataFrame:
    """Add a reject reason to collections that have no taxon."""
    return add_reject_reason(taxa_df, {"no_taxon": F.expr(_NO_TAXON)})


def bryophyte_rows(clean: DataFrame) -> DataFrame:
    """Parse the names, item lists and status of clean bryophyte rows. ``source_sheet`` is null."""
    is_valid_status = f"identification_status IN {tuple(words.IDENTIFICATION_STATUSES)}"
    return with_expressions(
        route_bryophytes(with_item_lists(prepare_bryophyte_taxa(clean))),
        source_sheet="string(NULL)",
        id_identification_status=f"bigint(if({is_valid_status}, identification_status, NULL))",
    )


def _to_preserved_specimen_facts(facts: DataFrame) -> DataFrame:
    basis = F.lit(words.PRESERVED_SPECIMEN)
    return facts.withColumns(
        {"basis_of_record": basis, "sample": cast_strict_integer("sample")}
    )


def bryophyte_legends(
    registry: DimensionRegistry, gazetteer: DataFrame
) -> dict[str, DataFrame]:
    """Build the plot (with coordinates), substrate (with abbreviations) and status dimensions."""
    grouped_plots = (
        coalesce_small_partitions(gazetteer)
        .filter("kind = 'plot'")
        .groupBy(F.expr("name AS code"))
    )
    coordinates_df = grouped_plots.agg(
        F.expr("min_by(coordinate, place_id) AS coordinate")
    )
    abbreviation = lookup_value(
        "name", {name: code for code, name in words.SUBSTRATES.items()}
    )
    return {
        "plot": enrich_dimension(
            build_dimension_table(registry, store.PLOT), coordinates_df, "code"
        ),
        "substrate": build_dimension_table(registry, store.SUBSTRATE).withColumn(
            "abbreviation", abbreviation
        ),
        "identification_status": create_literal_df(
            gazetteer.sparkSession,
            list(words.IDENTIFICATION_STATUSES.items()),
            store.TABLES["identification_status"],
        ),
    }


def build_bryophyte_kind(gazetteer: DataFrame) -> RecordKind:
    """Build the record kind for dried mosses and liverworts, locating plots via the gazetteer."""
    return RecordKind(
        "bryophytes",
        tables=["occurrence", "occurrence_bryophyte"],
        prepare=bryophyte_rows,
        details=[
            "life_form",
            "plot",
            "sample",
            "id_identification_status",
            *ARRAY_COLUMNS_BY_DIMENSION.values(),
        ],
        finish=_to_preserved_specimen_facts,
        dimensions=[store.LIFE_FORM, store.PLOT],
        item_lists=ARRAY_COLUMNS_BY_DIMENSION,
        legends=partial(bryophyte_legends, gazetteer=gazetteer),
    )


def route_citations(clean: DataFrame) -> DataFrame:
    """Add a reject reason to total rows and rows with no taxon. A review flag alone never rejects."""
    reject_rules = {
        "total_row": F.expr("parse_status = 'total_row'"),
        "no_taxon": F.expr(_NO_TAXON),
    }
    return add_reject_reason(tree_taxa(clean), reject_rules)


def _to_citation_facts(facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {"source": facts["origin_sheet"], "quantity": truncate_strict("quantity")}
    )


# A citation counts individuals in a publication, so it is not an occurrence.
CITATIONS = RecordKind(
    "citations",
    tables=["bibliographic_citation"],
    prepare=route_citations,
    details=["quantity"],
    finish=_to_citation_facts,
)


def as_living(facts: DataFrame) -> DataFrame:
    return facts.withColumn("basis_of_record", F.lit(words.LIVING_SPECIMEN))


# Specimens are never rejected: a tree without a usable name is still a valid occurrence.
SPECIMENS = RecordKind(
    "specimens",
    tables=["occurrence", "occurrence_arboretum"],
    prepare=tree_taxa,
    details=[
        "registration_number",
        "sector",
        "reproductive_status",
        "location_description",
    ],
    finish=as_living,
    dimensions=[store.SECTOR, store.REPRODUCTIVE_STATUS],
)


def _prepare_bed_rows(clean: DataFrame) -> DataFrame:
    parsed_df = resolve_registration_tags(flag_reconcilable(parse_taxon_names(clean)))
    return tree_taxa(parsed_df).withColumnRenamed("sector_location", "sector")


BEDS = RecordKind(
    "bed_inventory",
    tables=["occurrence", "occurrence_arboretum"],
    prepare=_prepare_bed_rows,
    details=["registration_number", "sector", "height_m"],
    finish=as_living,
    dimensions=[store.SECTOR],
)

TREE_CENSUS = RecordKind(
    "tree_census",
    tables=["occurrence", "occurrence_arboretum", "tree_measurement"],
    prepare=tree_taxa,
    details=["registration_number", "sector", "height_m", "diameter_cm"],
    finish=as_living,
    dimensions=[store.SECTOR],
)


def _route_visits(clean: DataFrame) -> DataFrame:
    reject_rules = {
        "no_taxon": F.expr(_NO_TAXON),
        "no_pollinator": F.isnull("pollinator"),
    }
    return add_reject_reason(tree_taxa(clean), reject_rules)


FLOWER_VISITS = RecordKind(
    "flower_visits",
    tables=["flower_visit"],
    prepare=_route_visits,
    details=["sector", "pollinator", "n_visits"],
    dimensions=[store.SECTOR, store.POLLINATOR],
)


def build_record_kinds(gazetteer: DataFrame) -> list[RecordKind]:
    return [
        build_bryophyte_kind(gazetteer),
        CITATIONS,
        SPECIMENS,
        BEDS,
        TREE_CENSUS,
        FLOWER_VISITS,
    ]
