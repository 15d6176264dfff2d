"""Build the taxonomy dimensions shared by all sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_by_name, with_expressions
from leafledger.model.columns import (
    BRYOPHYTE_POSITION_COLUMNS,
    POSITION_COLUMNS,
    SPECIES_KEY,
)
from leafledger.model.store import HIGHER_TAXA, SPECIES, TAXONOMY
from leafledger.operators.cleanse import normalize_missing
from leafledger.operators.dimensions import (
    Dimension,
    DimensionRegistry,
    first_seen_distinct,
    get_or_create_dimensions,
    resolve_hierarchy,
)
from leafledger.operators.joins import resolve_foreign_keys
from leafledger.operators.names import (
    flag_reconcilable,
    may_be_local_label,
    parse_taxon_names,
    scope_local_keys,
    split_epithets,
)
from leafledger.plans.cleaning.bryophytes import NAME_COLUMNS, staged_bryophyte_taxa
from leafledger.plans.cleaning.citations import fill_down_families
from leafledger.plans.cleaning.trees import clean_specimen_cells
from leafledger.runtime import materialize, repartition_small_input

TAXON = ("phylum", "family", *SPECIES_KEY)
# Order rows by source, then by position within the source.
LOAD_ORDER = ("source_no", *POSITION_COLUMNS)


def tree_taxa(clean: DataFrame) -> DataFrame:
    """Conform parsed tree names to the taxonomy schema.

    Tree records have no phylum. A local label such as 'Morfo-Espécie 3' is scoped to its row's
    position, since the same label on another row may refer to a different plant.
    """
    position = F.expr("source_file || '/' || source_sheet || '#' || source_row")
    scoped = scope_local_keys(clean, "epithet", "reconcile_across_sources", position)
    return scoped.withColumn("phylum", F.expr("string(NULL)"))


def union_in_load_order(
    sources: Sequence[DataFrame], columns: Sequence[str] = TAXON
) -> DataFrame:
    """Union the sources, adding ``source_no`` so that `LOAD_ORDER` orders all their rows."""
    return union_by_name(
        df.selectExpr(f"{source_no} AS source_no", *POSITION_COLUMNS, *columns)
        for source_no, df in enumerate(sources)
    )


def build_tree_mentions(*sources: DataFrame) -> DataFrame:
    """Aggregate rows with a cleaned ``family`` and a ``species_raw`` into weighted taxon mentions.

    Each mention has the `LOAD_ORDER` position of its first row and a row count, ``n_rows``. Raw
    names are deduplicated first, so each spelling is parsed once per family rather than per row.
    """
    name_columns = ("family", "species_raw")
    local_label_position = F.when(
        may_be_local_label("species_raw"), F.struct(*POSITION_COLUMNS)
    )
    rows = union_in_load_order(sources, name_columns).withColumn(
        "own_row", local_label_position
    )
    distinct_names = first_seen_distinct(rows, [*name_columns, "own_row"], LOAD_ORDER)
    mentions = tree_taxa(flag_reconcilable(parse_taxon_names(distinct_names)))
    return mentions.select(*LOAD_ORDER, *TAXON, "n_rows")


def taxon_mentions(staged: Tables) -> DataFrame:
    """Return the taxon mentions from the staged bryophytes, citations and specimens.

    Total rows add no new taxa, since they only repeat a family from an earlier row.
    """
    distinct_names = first_seen_distinct(
        staged["bryophytes"], NAME_COLUMNS, BRYOPHYTE_POSITION_COLUMNS
    )
    bryophytes = staged_bryophyte_taxa(
        repartition_small_input(distinct_names, BRYOPHYTE_POSITION_COLUMNS)
    )
    bryophytes = with_expressions(bryophytes, source_no="-1", source_sheet="''")
    trees = build_tree_mentions(
        fill_down_families(staged["citations"]),
        clean_specimen_cells(staged["specimens"]),
    )
    return union_by_name([trees, bryophytes.select(*trees.columns)])


def count_species_with_author(staged: Tables) -> DataFrame:
    """Count rows with a non-null author per species across the three sources, as ``n_rows``."""
    trees = union_by_name(
        staged[source].select("species_raw") for source in ("citations", "specimens")
    )
    trees = parse_taxon_names(trees.groupBy("species_raw").count())
    bryophytes = staged["bryophytes"].groupBy("genus", "epithet", "author").count()
    bryophytes = split_epithets(normalize_missing(bryophytes, ["genus", "author"]))
    with_author = union_by_name([trees, bryophytes]).filter(
        f"author IS NOT NULL AND {SPECIES.is_named}"
    )
    return with_author.groupBy(*SPECIES_KEY).agg(F.expr("sum(count) AS n_rows"))


def _register_taxa(
    stored: Tables, mentions: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[DataFrame, DimensionRegistry]:
    key = [
        name for name in TAXON if any(name in dimension.key for dimension in dimensions)
    ]
    taxa = materialize(
        first_seen_distinct(mentions, key, LOAD_ORDER, weight="n_rows"), "taxa"
    )
    return taxa, get_or_create_dimensions(
        stored, taxa, dimensions, LOAD_ORDER, sums=["n_rows"]
    )


def merge_higher_taxa(stored: Tables, mentions: DataFrame) -> DataFrame:
    """Return all existing and new phyla, families, genera and authors, with their parent keys."""
    _, registry = _register_taxa(stored, mentions, HIGHER_TAXA)

    def select_rank(dimension: Dimension) -> DataFrame:
        columns = [
            f"'{dimension.table}' AS taxon_rank",
            "id",
            f"{dimension.table} AS name",
            "is_new",
        ]
        for parent in dimension.parents:
            columns += [
                f"{parent.table} AS parent_name",
                f"{parent.id_column} AS id_parent",
            ]
        return resolve_hierarchy(registry, dimension).selectExpr(*columns)

    return union_by_name(map(select_rank, HIGHER_TAXA))


def reconcile_species(stored: Tables, mentions: DataFrame) -> DataFrame:
    """Return all existing and new species, with their foreign keys and source row counts."""
    taxa, registry = _register_taxa(stored, mentions, TAXONOMY)
    species = resolve_hierarchy(registry, SPECIES)
    if registry[SPECIES].stored is None:
        return species
    # Registration only counts rows for new species, so recount to include existing ones.
    resolved = resolve_foreign_keys(taxa, [registry[SPECIES].by_key], LOAD_ORDER)
    counts = resolved.groupBy(F.expr("id_species AS id")).agg(
        F.expr("sum(n_rows) AS n_rows")
    )
    return species.drop("n_rows").join(counts, "id", "left").fillna({"n_rows": 0})
