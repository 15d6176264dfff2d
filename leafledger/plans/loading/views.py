"""Denormalized views of the normalized tables. An unmatched foreign key never drops a row."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, union_with_tag
from leafledger.model import vocabulary as words
from leafledger.model.columns import ORIGIN_COLUMNS, POSITION_COLUMNS, SPECIES_KEY
from leafledger.model.store import SPECIES
from leafledger.operators.dimensions import get_natural_keys
from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys
from leafledger.operators.names import parse_taxon_names
from leafledger.runtime import fits_broadcast, materialize


def _lookup_by_id(store: Tables, table: str, *columns: str) -> Lookup:
    return Lookup(
        store[table].selectExpr(f"id AS id_{table}", *columns), [f"id_{table}"]
    )


def species_classification_view(store: Tables) -> DataFrame:
    """Return the ids and names of each species' higher taxa and author, keyed by ``id_species``."""

    def with_parent(table: str, parent: Lookup, *columns: str) -> Lookup:
        child, key, _ = _lookup_by_id(store, table, *parent.key, *columns)
        return Lookup(resolve_foreign_keys(child, [parent], key), key)

    families = with_parent(
        "family", _lookup_by_id(store, "phylum", "name AS phylum"), "name AS family"
    )
    genera = with_parent("genus", families, "name AS genus")
    species, key, _ = with_parent(
        "species", genera, "id_author", "epithet", "infraspecific"
    )
    classification = resolve_foreign_keys(
        species, [_lookup_by_id(store, "author", "name AS author")], key
    )
    # Materialize: Spark cannot estimate a join's size and would shuffle all facts to join to it.
    return materialize(classification, "classification")


def classified_facts_view(store: Tables, *columns: str) -> DataFrame:
    """Return occurrences and citations with their taxon ids and any extra ``columns``."""
    tables = {name: store[name] for name in ("occurrence", "bibliographic_citation")}
    taxa, key, _ = _lookup_by_id(store, "species", "id_genus")
    for rank, parent in pairwise(("genus", "family", "phylum")):
        taxa = resolve_foreign_keys(
            taxa, [_lookup_by_id(store, rank, f"id_{parent}")], key
        )
    # Broadcast if it fits: Spark cannot tell that these joins yield only four ids per species,
    # and would shuffle all facts.
    taxa = Lookup(F.broadcast(taxa) if fits_broadcast(taxa) else taxa, key)
    return resolve_foreign_keys(
        union_with_tag(tables, "fact_table"), [taxa], ["id"]
    ).selectExpr(
        "fact_table",
        "id",
        "id_species",
        "id_genus",
        "id_family",
        "id_phylum",
        "basis_of_record",
        "identification_qualifier",
        *ORIGIN_COLUMNS,
        *columns,
    )


def fact_overview(store: Tables) -> DataFrame:
    """Extend `classified_facts_view` with quantity, registration number and bridge row counts."""
    bridges = {
        f"n_{name}s": store[f"occurrence_{name}"] for name in ("substrate", "remark")
    }
    bridge_rows = (
        df.selectExpr("id_occurrence AS id", f"1L AS {name}")
        for name, df in bridges.items()
    )
    details = union_by_name(
        [
            store["occurrence_arboretum"].select("id", "registration_number"),
            *bridge_rows,
        ]
    )
    details = details.groupBy(F.lit("occurrence").alias("fact_table"), "id").agg(
        F.expr("max(registration_number) AS registration_number"),
        *(F.sum(name).alias(name) for name in bridges),
    )
    facts = classified_facts_view(store, "quantity").join(
        details, ["fact_table", "id"], "left"
    )
    return facts.fillna(0, list(bridges))


def _concat_bridged_names(
    bridge: DataFrame, name_lookup: Lookup, group_key: str, separator: str
) -> DataFrame:
    """Concatenate a bridge table's names per ``group_key`` to avoid fan-out in later joins."""
    column = name_lookup.table.columns[-1]
    concatenated = F.array_join(F.sort_array(F.collect_list(column)), separator).alias(
        column
    )
    return (
        resolve_foreign_keys(bridge, [name_lookup], [group_key])
        .groupBy(group_key)
        .agg(concatenated)
    )


def occurrence_view(store: Tables) -> DataFrame:
    """Return each occurrence with its taxon names, subtype details, substrates and remarks."""
    # Resolve lookups on the detail tables before joining, so full records are shuffled only once.
    detail_lookups = {
        "occurrence_bryophyte": [
            _lookup_by_id(store, "plot", "code AS plot", "coordinate"),
            _lookup_by_id(store, "life_form", "type AS life_form"),
            _lookup_by_id(
                store, "identification_status", "description AS identification_status"
            ),
        ],
        "occurrence_arboretum": [
            _lookup_by_id(store, "sector", "name AS sector"),
            _lookup_by_id(store, "reproductive_status", "name AS reproductive_status"),
        ],
    }
    records = store["occurrence"]
    broadcast_lookups = []
    for detail_table, lookups in detail_lookups.items():
        # Defer broadcast lookups to the end, so their columns are never shuffled.
        broadcast_lookups += [dim for dim in lookups if fits_broadcast(dim.table)]
        shuffle_lookups = [dim for dim in lookups if not fits_broadcast(dim.table)]
        records = records.join(
            resolve_foreign_keys(store[detail_table], shuffle_lookups, ["id"]),
            "id",
            "left",
        )
    for table, column, separator in (
        ("substrate", "name AS substrates", words.SUBSTRATE_SEPARATOR),
        ("remark", "comment AS remarks", words.REMARK_SEPARATOR),
    ):
        name_lookup = _lookup_by_id(store, table, column)
        concatenated = _concat_bridged_names(
            store[f"occurrence_{table}"], name_lookup, "id_occurrence", separator
        )
        records = records.join(
            concatenated.withColumnRenamed("id_occurrence", "id"), "id", "left"
        )
    lookups = [
        Lookup(species_classification_view(store), ["id_species"], stored=True),
        *broadcast_lookups,
    ]
    return resolve_foreign_keys(
        records, lookups, ["id"], store["occurrence"]
    ).selectExpr(
        "id",
        "basis_of_record",
        "phylum",
        "family",
        *SPECIES_KEY,
        "identification_qualifier",
        "life_form",
        "identification_status",
        "plot",
        "coordinate",
        "sample",
        "substrates",
        "remarks",
        "sector",
        "reproductive_status",
        "registration_number",
    )


def tree_view(store: Tables, trees: DataFrame | None = None) -> DataFrame:
    """Add sector, reproductive status and species names to ``trees`` (default: all living trees).

    If given, ``trees`` must already include the arboretum detail columns.
    """
    if trees is None:
        trees = store["occurrence"].select("id", "id_species")
        trees = trees.join(store["occurrence_arboretum"], "id")
    lookups = [
        _lookup_by_id(store, table, f"name AS {table}")
        for table in ("sector", "reproductive_status")
    ]
    return resolve_foreign_keys(trees, [*lookups, _species_name_lookup(store)], ["id"])


def field_study_view(store: Tables) -> DataFrame:
    """Return the union of tree measurements and flower visits, tagged by ``source``."""
    trees = store["occurrence"].join(store["tree_measurement"], "id")
    trees = trees.join(store["occurrence_arboretum"], "id")
    facts = union_with_tag(
        {"tree_census": trees, "flower_visits": store["flower_visit"]}, "source"
    )
    lookups = [
        _lookup_by_id(store, table, f"name AS {table}")
        for table in ("sector", "pollinator")
    ]
    return resolve_foreign_keys(
        facts, [*lookups, _species_name_lookup(store)], ["id"]
    ).selectExpr(
        "source",
        "id",
        *ORIGIN_COLUMNS,
        "id_species",
        *SPECIES_KEY,
        "sector",
        "registration_number",
        "height_m",
        "diameter_cm",
        "pollinator",
        "n_visits",
    )


def _species_name_lookup(store: Tables) -> Lookup:
    return Lookup(
        get_natural_keys(store, SPECIES).withColumnRenamed("id", "id_species"),
        ["id_species"],
    )


def species_status_view(store: Tables) -> DataFrame:
    """Return each species status row with its species name, conservation code and domains."""
    domain_names = store["phytogeographic_domain"].selectExpr(
        "id AS id_domain", "name AS domains"
    )
    domains = _concat_bridged_names(
        store["species_domain"],
        Lookup(domain_names, ["id_domain"]),
        "id_species",
        words.PLACE_SEPARATOR,
    )
    lookups = [
        _lookup_by_id(store, "conservation_status", "code AS conservation_code"),
        _species_name_lookup(store),
        Lookup(domains, ["id_species"]),
    ]
    status = resolve_foreign_keys(store["species_status"], lookups, ["id_species"])
    return status.select(
        *SPECIES_KEY, "origin", "conservation_code", "is_endemic", "domains"
    )


def species_range_view(store: Tables, gazetteer: DataFrame) -> DataFrame:
    """Return each species' countries and states from the gazetteer, plus its free-text areas."""
    species_places = union_by_name(
        store[f"species_{kind}"].selectExpr("id_species", f"id_{kind} AS place_id")
        for kind in ("country", "state")
    )
    places = gazetteer.selectExpr(
        "place_id",
        "kind",
        "name AS place_name",
        "if(kind = 'country', place_id, country_id) AS country_id",
    )
    areas = store["species_geographic_area"].selectExpr(
        "id_species", "'area' AS kind", "description AS place_name"
    )
    ranges = union_by_name(
        [lookup(species_places, places, ["place_id"], ["id_species"]), areas]
    )
    named_ranges = resolve_foreign_keys(
        ranges, [_species_name_lookup(store)], ["place_name"]
    )
    return named_ranges.select(
        *SPECIES_KEY, "kind", "place_name", "place_id", "country_id"
    )


def species_profile_view(store: Tables, corrected_names: DataFrame) -> DataFrame:
    """Return every species with its status and its counts of facts, corrected rows and places."""
    species_names = materialize(_species_name_lookup(store).table, "species")
    parsed_corrections = parse_taxon_names(corrected_names)
    count_sources = {
        "n_occurrences": store["occurrence"],
        "n_citations": store["bibliographic_citation"],
        "n_corrected": lookup(
            parsed_corrections, species_names, SPECIES_KEY, POSITION_COLUMNS
        ),
        "n_domains": store["species_domain"],
        "n_countries": store["species_country"],
        "n_states": store["species_state"],
        "n_areas": store["species_geographic_area"],
    }
    tagged_ids = union_with_tag(
        {name: df.select("id_species") for name, df in count_sources.items()}, "counted"
    )
    counts = tagged_ids.groupBy("id_species").agg(
        *(
            F.count_if(tagged_ids["counted"] == name).alias(name)
            for name in count_sources
        )
    )
    code_lookup = _lookup_by_id(
        store, "conservation_status", "code AS conservation_code"
    )
    status = resolve_foreign_keys(
        store["species_status"], [code_lookup], ["id_species"]
    )
    profiles = species_names.join(status, "id_species", "left").join(
        counts, "id_species", "left"
    )
    fact_columns = list(count_sources)[:3]
    place_columns = list(count_sources)[3:]
    columns = [
        *SPECIES_KEY,
        *fact_columns,
        "origin",
        "conservation_code",
        "is_endemic",
        *place_columns,
    ]
    return profiles.fillna(0, list(count_sources)).selectExpr(
        "id_species AS id", *columns
    )
