"""Exact reports on species citations, holdings and geographic distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, union_with_tag
from leafledger.functions.numbers import truncate_strict
from leafledger.model import vocabulary as words
from leafledger.model.columns import SHEET_COLUMNS, SPECIES_KEY
from leafledger.model.store import SPECIES
from leafledger.operators.joins import lookup
from leafledger.operators.ordered import RunningAggregate, prefix_scan
from leafledger.plans.loading.taxa import tree_taxa
from leafledger.plans.loading.views import species_classification_view
from leafledger.runtime import materialize

_RANKS = ("phylum", "family", "genus")


def citation_family_summary(clean_citations: DataFrame) -> DataFrame:
    """Count the individuals and taxa that each publication cites per family.

    Total rows in the source sheets have no taxon name, so they are filtered out along with the
    other unnamed rows.
    """
    citations = tree_taxa(clean_citations).filter(SPECIES.is_named)
    citations = citations.withColumn("quantity", truncate_strict("quantity"))
    return citations.groupBy(*SHEET_COLUMNS, "family").agg(
        F.expr("count(1) AS n_citations"),
        F.expr("coalesce(sum(quantity), 0) AS n_individuals"),
        F.expr("count_if(quantity IS NULL) AS n_without_quantity"),
        F.expr(f"count(DISTINCT struct({', '.join(SPECIES_KEY)})) AS n_taxa"),
    )


def taxon_source_coverage(tables_by_source: Tables) -> DataFrame:
    """Count each binomial's rows per source and classify it as cited, held or both."""
    rows = union_with_tag(
        {s: df.select("binomial", "source_file") for s, df in tables_by_source.items()},
        "source",
    )
    file_counts = rows.groupBy("binomial", "source_file").agg(
        *(
            F.expr(f"count_if(source = '{source}') AS n_{source}")
            for source in tables_by_source
        )
    )
    counts = file_counts.groupBy("binomial").agg(
        *(F.expr(f"sum(n_{source}) AS n_{source}") for source in tables_by_source),
        F.expr("count(1) AS n_files"),
    )
    coverage = """CASE WHEN n_citations = 0 THEN 'held_only'
                       WHEN n_bryophytes + n_specimens = 0 THEN 'cited_only'
                       ELSE 'both' END"""
    return counts.withColumn("coverage", F.expr(coverage))


def taxonomy_rollup(store: Tables) -> DataFrame:
    """Count occurrences and species per genus, family and phylum, with a grand total."""
    species_counts = store["occurrence"].groupBy("id_species").count()
    measures = (
        F.expr("coalesce(sum(count), 0) AS n_occurrences"),
        F.expr("count(id_species) AS n_species"),
    )
    rollup_level = F.expr(
        "CASE WHEN grouping(family) = 1 THEN 'phylum' WHEN grouping(genus) = 1 THEN 'family'"
        " ELSE 'genus' END AS rollup_level"
    )
    classified = lookup(
        species_counts,
        species_classification_view(store),
        ["id_species"],
        ["id_species"],
    )
    subtotals = classified.groupingSets([_RANKS[:1], _RANKS[:2], _RANKS], *_RANKS).agg(
        rollup_level, *measures
    )
    # Computed separately because grouping sets return no total row for an empty table.
    grand_total = species_counts.agg(F.expr("'all' AS rollup_level"), *measures)
    return union_by_name([subtotals, grand_total]).select(
        "rollup_level", *_RANKS, "n_occurrences", "n_species"
    )


def taxon_accumulation(df: DataFrame) -> DataFrame:
    """Count new and cumulative binomials per file, in file name order; ``binomial`` may be null."""
    file_taxa = materialize(df.select("source_file", "binomial").distinct(), "held")
    first_seen = (
        file_taxa.dropna()
        .groupBy("binomial")
        .agg(
            F.expr("min(source_file) AS source_file"),
            F.expr("count(1) = 1 AS is_exclusive"),
        )
    )
    file_counts = (
        union_by_name([file_taxa, first_seen.drop("binomial")])
        .groupBy("source_file")
        .agg(
            F.expr("count(binomial) AS n_taxa"),
            F.expr("count(is_exclusive) AS n_new"),
            F.expr("count_if(is_exclusive) AS n_exclusive"),
        )
    )
    running_totals = {
        "file_no": RunningAggregate("sum", F.lit(1)),
        "n_cumulative": RunningAggregate("sum", F.expr("n_new")),
    }
    curve = prefix_scan(
        materialize(file_counts, "files"), ["source_file"], running_totals
    ).rows
    return curve.select(
        "source_file", "file_no", "n_taxa", "n_new", "n_exclusive", "n_cumulative"
    )


def threatened_holdings(
    clean_specimens: DataFrame, species_status: DataFrame
) -> DataFrame:
    """Return the sectors with trees of a species listed as threatened under any spelling."""
    threatened = species_status.filter(
        species_status["conservation_code"].isin(*words.THREATENED_CODES)
    )
    threatened = threatened.select("genus", "epithet").dropna().distinct()
    threatened = materialize(
        threatened.withColumn("is_threatened", F.lit(True)), "threatened"
    )
    specimen_counts = clean_specimens.groupBy(
        "source_file", "sector", "genus", "epithet"
    ).count()
    specimen_counts = lookup(
        specimen_counts, threatened, ["genus", "epithet"], ["source_file", "sector"]
    )
    sector_counts = specimen_counts.groupBy("source_file", "sector").agg(
        F.expr("sum(count) AS n_specimens"),
        F.expr("sum(if(is_threatened, count, 0)) AS n_threatened"),
        F.expr("count(is_threatened) AS n_threatened_taxa"),
    )
    threatened_share = F.expr("n_threatened / n_specimens")
    return sector_counts.filter("n_threatened > 0").withColumn(
        "threatened_share", threatened_share
    )


def regional_richness(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count each country's species, species exclusive to it, and states with any species."""
    countries = gazetteer.filter("kind = 'country'").selectExpr(
        "place_id AS country_id", "name AS country"
    )
    species_places = lookup(
        places.dropna(subset="epithet"), countries, ["country_id"], ["genus", "epithet"]
    )
    # Both collected sets are bounded by the number of places in the gazetteer.
    species_ranges = (
        species_places.dropna(subset="country")
        .groupBy("genus", "epithet")
        .agg(
            F.expr("collect_set(country_id) AS countries"),
            F.expr(
                "collect_set(if(kind = 'state', struct(country_id, place_id), NULL)) AS states"
            ),
        )
    )
    country_structs_sql = "transform(countries, id -> named_struct('country_id', id, 'place_id', bigint(NULL)))"
    exploded = species_ranges.selectExpr(
        "size(countries) = 1 AS is_exclusive",
        f"inline({country_structs_sql} || states)",
    )
    counts = exploded.groupBy("country_id").agg(
        F.expr("count_if(place_id IS NULL) AS n_species"),
        F.expr("count_if(place_id IS NULL AND is_exclusive) AS n_exclusive"),
        F.expr("count(DISTINCT place_id) AS n_states"),
    )
    return countries.join(counts, "country_id", "left").fillna(0)
