"""Loaders for species-level data: status and geographic range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.frames import ColumnOrName, Tables
from leafledger.functions.codes import split_multivalued
from leafledger.functions.text import squeeze
from leafledger.model import vocabulary as words
from leafledger.model.columns import POSITION_COLUMNS, SPECIES_KEY
from leafledger.model.store import (
    AREA,
    CONSERVATION_STATUS,
    DOMAIN,
    SPECIES,
    TABLES,
    TAXONOMY,
)
from leafledger.operators.dimensions import (
    get_or_create_dimensions,
    get_or_create_from_arrays,
)
from leafledger.operators.facts import ROW_NO, number_batch
from leafledger.operators.joins import lookup, resolve_foreign_keys
from leafledger.operators.merge import earliest_per_key
from leafledger.operators.names import parse_taxon_names
from leafledger.plans.loading.changes import (
    build_bridge_changes,
    build_dimension_changes,
    register_rows,
    build_upsert_changes,
)
from leafledger.plans.loading.taxa import LOAD_ORDER, TAXON, union_in_load_order
from leafledger.runtime import in_parallel, materialize
from leafledger.sources.warehouse import Changes

_STATUS_COLUMNS = ("origin", "conservation_status", "is_endemic")


def _filter_named_rows(clean: DataFrame) -> DataFrame:
    """Keep rows with a scientific name, since local labels cannot be matched across records."""
    parsed = parse_taxon_names(clean).filter("genus IS NOT NULL")
    return parsed.withColumn("phylum", F.expr("string(NULL)"))


def _parse_places(text: ColumnOrName) -> Column:
    items = split_multivalued(text, words.PLACE_SEPARATOR)
    return F.array_except(items, F.lit(list(words.PLACE_NULL_TOKENS)))


def union_status_records(beds: DataFrame, checklists: DataFrame) -> DataFrame:
    """Union the species status records of cleaned bed rows and checklist rows, in that order."""
    beds = beds.withColumn("is_endemic", F.expr("boolean(NULL)"))
    columns = [*TAXON, *_STATUS_COLUMNS, "phytogeographic_domain AS domains"]
    rows = union_in_load_order(
        [_filter_named_rows(beds), _filter_named_rows(checklists)], columns
    )
    return rows.withColumn("domains", _parse_places("domains"))


def resolve_species_status(
    status_records: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first non-null origin, conservation code and endemism flag for each species."""
    sort_key = f"struct({', '.join(order)})"
    first_non_null = (
        f"min_by({name}, if({name} IS NULL, NULL, {sort_key})) AS {name}"
        for name in _STATUS_COLUMNS
    )
    return _with_threat_code(
        status_records.groupBy(*SPECIES_KEY).agg(*map(F.expr, first_non_null))
    )


def _with_threat_code(df: DataFrame) -> DataFrame:
    code = F.coalesce("conservation_status", F.lit(words.DEFAULT_CONSERVATION_CODE))
    return df.withColumn("conservation_code", code)


def load_species_status(
    stored: Tables, beds: DataFrame, checklists: DataFrame
) -> Changes:
    """Load each species' origin, conservation status, endemism and phytogeographic domains."""
    batch = number_batch(union_status_records(beds, checklists), LOAD_ORDER)
    rows_with_code = _with_threat_code(batch.rows)
    registry, domains = in_parallel(
        beds.sparkSession,
        [
            lambda: register_rows(
                stored,
                rows_with_code,
                batch.last_row_no,
                [*TAXONOMY, CONSERVATION_STATUS],
            ),
            lambda: get_or_create_from_arrays(stored, batch.rows, "domains", DOMAIN),
        ],
    )
    species_lookup = registry[SPECIES].by_key
    code_lookup = registry[CONSERVATION_STATUS].by_key
    status = resolve_foreign_keys(
        resolve_species_status(batch.rows, [ROW_NO]),
        [species_lookup, code_lookup],
        SPECIES_KEY,
    )
    species_domains = batch.rows.selectExpr(
        *SPECIES_KEY, "explode(domains) AS domain"
    ).distinct()
    species_domains = resolve_foreign_keys(
        species_domains, [species_lookup, domains.by_key], species_domains.columns
    )
    bridge_rows = species_domains.selectExpr(
        "id_species", f"{DOMAIN.id_column} AS id_domain"
    )
    return (
        build_upsert_changes(
            stored, {"species_status": status.select(*TABLES["species_status"].names)}
        )
        | build_bridge_changes(stored, {"species_domain": bridge_rows})
        | build_dimension_changes(stored, registry | {DOMAIN: domains})
    )


def select_named_checklist_rows(clean: DataFrame) -> DataFrame:
    return _filter_named_rows(clean).select(*POSITION_COLUMNS, *TAXON, "distribution")


def resolve_places(
    df: DataFrame, gazetteer: DataFrame, species_columns: Sequence[str]
) -> DataFrame:
    """Explode ``distribution`` into places, deduplicated per ``species_columns`` key.

    Items are matched against the gazetteer case-insensitively. A match is a 'country' or a 'state',
    with ``place_id`` and ``country_id``; a country takes precedence over a state of the same name.
    Unmatched items are classified as 'area'.
    """
    known_places = gazetteer.filter("kind IN ('country', 'state')").selectExpr(
        "lower(name) AS folded",
        "kind",
        "name",
        "place_id",
        "if(kind = 'country', place_id, country_id) AS country_id",
    )
    known_places = earliest_per_key(known_places, ["folded"], ["kind", "place_id"])
    items = df.select(
        *species_columns,
        F.explode(_parse_places(squeeze("distribution"))).alias("item"),
    )
    places = lookup(
        items.withColumn("folded", F.lower("item")),
        known_places,
        ["folded"],
        species_columns,
    )
    return places.selectExpr(
        *species_columns,
        "coalesce(kind, 'area') AS kind",
        "coalesce(name, item) AS place_name",
        "place_id",
        "country_id",
    ).distinct()


def load_species_checklist(
    stored: Tables, clean: DataFrame, gazetteer: DataFrame
) -> Changes:
    """Load each species' countries, states and free-text areas, preserving gazetteer ids."""
    batch = number_batch(select_named_checklist_rows(clean), POSITION_COLUMNS)
    registry = register_rows(stored, batch.rows, batch.last_row_no, TAXONOMY)
    rows = resolve_foreign_keys(batch.rows, [registry[SPECIES].by_key], [ROW_NO])
    places = materialize(resolve_places(rows, gazetteer, ["id_species"]), "places")
    areas = get_or_create_dimensions(
        stored, places.filter("kind = 'area'"), [AREA], AREA.key
    )

    countries = gazetteer.filter("kind = 'country'").selectExpr(
        "place_id AS id", "name"
    )
    states = gazetteer.filter("kind = 'state'").join(
        countries.selectExpr("id AS country_id", "id AS id_country"),
        "country_id",
        "left",
    )
    states = states.selectExpr("place_id AS id", "name", "id_country")
    bridges = {
        f"species_{kind}": places.filter(f"kind = '{kind}'").selectExpr(
            "id_species", f"place_id AS id_{kind}"
        )
        for kind in ("country", "state")
    }
    return (
        build_dimension_changes(stored, registry | areas)
        | build_upsert_changes(stored, {"country": countries, "state": states})
        | build_bridge_changes(stored, bridges)
    )
