"""Map the three combined tables of a legacy database dump to the store's table layout.

The legacy database enforced only primary keys, so foreign keys may be orphaned and natural keys
may be duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafledger.sources.inputs import read_inputs

DUMP_TABLES = ("stored_taxa", "stored_occurrences", "stored_satellites")
SUBTYPES = ("bryophyte", "arboretum")

_RANK_COLUMNS = {
    "phylum": ["name"],
    "family": ["id_parent AS id_phylum", "name"],
    "genus": ["id_parent AS id_family", "name"],
    "author": ["name"],
    "species": [
        "id_parent AS id_genus",
        "id_author",
        "name AS epithet",
        "infraspecific",
    ],
}


def split_taxonomy_tables(taxa: DataFrame) -> dict[str, DataFrame]:
    """Split the taxa by rank into the five taxonomy tables."""
    return {
        rank: taxa.filter(f"taxon_rank = '{rank}'").selectExpr("id", *columns)
        for rank, columns in _RANK_COLUMNS.items()
    }


def split_detail_tables(details: DataFrame) -> dict[str, DataFrame]:
    """Split rows by subtype into the two detail tables. Plots and sectors are text, not ids."""
    return {
        f"occurrence_{subtype}": details.filter(f"subtype = '{subtype}'")
        for subtype in SUBTYPES
    }


def read_legacy_store(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the legacy dump in ``data_dir`` as DataFrames keyed by store table name."""
    taxa, occurrences, details = read_inputs(spark, data_dir, *DUMP_TABLES)
    return (
        split_taxonomy_tables(taxa)
        | {"occurrence": occurrences}
        | split_detail_tables(details)
    )
