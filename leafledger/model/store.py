"""Table schemas, dimensions and key constraints of the normalized store."""

from __future__ import annotations

from collections.abc import Collection

from leafledger.model.columns import DOUBLE, BOOLEAN, LONG, ORIGIN_COLUMNS, TEXT, schema
from leafledger.operators.constraints import Constraint, ForeignKey, UniqueKey
from leafledger.operators.dimensions import Dimension

# Tables populated from the bryophyte, citation and specimen sources.
CORE_TABLES = {
    "phylum": schema(id=LONG, name=TEXT),
    "family": schema(id=LONG, id_phylum=LONG, name=TEXT),
    "genus": schema(id=LONG, id_family=LONG, name=TEXT),
    "author": schema(id=LONG, name=TEXT),
    "species": schema(
        id=LONG, id_genus=LONG, id_author=LONG, epithet=TEXT, infraspecific=TEXT
    ),
    "life_form": schema(id=LONG, type=TEXT),
    "plot": schema(id=LONG, code=TEXT, coordinate=TEXT),
    "identification_status": schema(id=LONG, description=TEXT),
    "substrate": schema(id=LONG, name=TEXT, abbreviation=TEXT),
    "remark": schema(id=LONG, comment=TEXT),
    "sector": schema(id=LONG, name=TEXT),
    "reproductive_status": schema(id=LONG, name=TEXT),
    "occurrence": schema(
        id=LONG,
        id_species=LONG,
        basis_of_record=TEXT,
        origin_file=TEXT,
        origin_sheet=TEXT,
        origin_row=LONG,
        identification_qualifier=TEXT,
        origin_source=TEXT,
    ),
    "occurrence_bryophyte": schema(
        id=LONG,
        id_life_form=LONG,
        id_identification_status=LONG,
        id_plot=LONG,
        sample=LONG,
    ),
    "occurrence_arboretum": schema(
        id=LONG,
        id_sector=LONG,
        id_reproductive_status=LONG,
        registration_number=TEXT,
        location_description=TEXT,
        height_m=DOUBLE,
    ),
    "occurrence_substrate": schema(id_occurrence=LONG, id_substrate=LONG),
    "occurrence_remark": schema(id_occurrence=LONG, id_remark=LONG),
    "bibliographic_citation": schema(
        id=LONG,
        id_species=LONG,
        source=TEXT,
        quantity=LONG,
        identification_qualifier=TEXT,
        origin_file=TEXT,
        origin_sheet=TEXT,
        origin_row=LONG,
    ),
}

# Species-level attributes from bed inventories and checklists.
SPECIES_TABLES = {
    "conservation_status": schema(id=LONG, code=TEXT),
    "phytogeographic_domain": schema(id=LONG, name=TEXT),
    "species_status": schema(
        id_species=LONG, origin=TEXT, is_endemic=BOOLEAN, id_conservation_status=LONG
    ),
    "species_domain": schema(id_species=LONG, id_domain=LONG),
    "country": schema(id=LONG, name=TEXT),
    "state": schema(id=LONG, name=TEXT, id_country=LONG),
    "species_country": schema(id_species=LONG, id_country=LONG),
    "species_state": schema(id_species=LONG, id_state=LONG),
    "species_geographic_area": schema(id=LONG, id_species=LONG, description=TEXT),
}

# Additional tables populated from tree censuses and pollinator surveys.
FIELD_STUDY_TABLES = {
    "tree_measurement": schema(id=LONG, diameter_cm=DOUBLE),
    "pollinator": schema(id=LONG, name=TEXT),
    "flower_visit": schema(
        id=LONG,
        id_species=LONG,
        id_pollinator=LONG,
        id_sector=LONG,
        n_visits=LONG,
        identification_qualifier=TEXT,
        origin_file=TEXT,
        origin_sheet=TEXT,
        origin_row=LONG,
    ),
}

TABLES = CORE_TABLES | SPECIES_TABLES | FIELD_STUDY_TABLES

PHYLUM = Dimension("phylum", {"name": "phylum"})
FAMILY = Dimension("family", {"name": "family"}, parents=[PHYLUM])
GENUS = Dimension("genus", {"name": "genus"}, parents=[FAMILY])
AUTHOR = Dimension("author", {"name": "author"})
# Family and qualifier are not part of the natural key, so they never create separate species rows.
# Different author spellings do.
SPECIES = Dimension(
    "species",
    {"epithet": "epithet", "infraspecific": "infraspecific"},
    parents=[GENUS, AUTHOR],
    named_by=["genus", "epithet"],
)
HIGHER_TAXA = (PHYLUM, FAMILY, GENUS, AUTHOR)
TAXONOMY = (*HIGHER_TAXA, SPECIES)

LIFE_FORM = Dimension("life_form", {"type": "life_form"})
PLOT = Dimension("plot", {"code": "plot"})
SUBSTRATE = Dimension("substrate", {"name": "substrate"})
REMARK = Dimension("remark", {"comment": "remark"})
SECTOR = Dimension("sector", {"name": "sector"})
REPRODUCTIVE_STATUS = Dimension("reproductive_status", {"name": "reproductive_status"})
POLLINATOR = Dimension("pollinator", {"name": "pollinator"})
CONSERVATION_STATUS = Dimension("conservation_status", {"code": "conservation_code"})
DOMAIN = Dimension("phytogeographic_domain", {"name": "domain"})
AREA = Dimension(
    "species_geographic_area", {"id_species": "id_species", "description": "place_name"}
)
_DIMENSIONS = {
    dimension.table: dimension
    for dimension in (
        *TAXONOMY,
        *(LIFE_FORM, PLOT, SUBSTRATE, REMARK, SECTOR, REPRODUCTIVE_STATUS),
        *(POLLINATOR, CONSERVATION_STATUS, DOMAIN, AREA),
    )
}

# Detail and bridge tables are partitioned by id ranges of this size, since a sheet's facts have
# consecutive ids.
_IDS_PER_BLOCK = 4_096

# A column 'id_x' is a foreign key to table 'x', with these exceptions.
_PARENT_TABLE_OVERRIDES = {
    ("occurrence_bryophyte", "id"): "occurrence",
    ("occurrence_arboretum", "id"): "occurrence",
    ("occurrence_substrate", "id_occurrence"): "occurrence_bryophyte",
    ("occurrence_remark", "id_occurrence"): "occurrence_bryophyte",
    ("tree_measurement", "id"): "occurrence_arboretum",
    ("species_domain", "id_domain"): "phytogeographic_domain",
}

HAS_ORIGIN = "origin_file IS NOT NULL AND origin_row IS NOT NULL"


def primary_key(table: str) -> list[str]:
    """Return the primary key columns: both ids for a bridge table, otherwise the first column."""
    columns = TABLES[table].names
    return columns if all(name.startswith("id_") for name in columns) else columns[:1]


def partition_columns(table: str) -> list[str]:
    """Return the columns whose values determine a row's bucket."""
    if dimension := _DIMENSIONS.get(table):
        parent_id_columns = {
            name: p.id_column for p in dimension.parents for name in p.name_columns
        }
        return [
            (dimension.stored_names | parent_id_columns)[name]
            for name in dimension.filed_under
        ]
    return (
        ["origin_file"]
        if "origin_file" in TABLES[table].names
        else TABLES[table].names[:1]
    )


def _partition_key(table: str) -> str:
    """Return the partition expression for a table.

    It colocates the rows a load looks up: dimensions by name, facts by file, and the rest by id.
    """
    if table in _DIMENSIONS:
        return _DIMENSIONS[table].partition_key
    (column,) = partition_columns(table)
    return column if column == "origin_file" else f"{column} div {_IDS_PER_BLOCK}"


PARTITION_KEYS = {table: _partition_key(table) for table in TABLES}
PRIMARY_KEYS = [
    UniqueKey(f"{name}_id", name, primary_key(name), primary=True) for name in TABLES
]
NATURAL_KEYS = [
    UniqueKey(
        "species_key", "species", ["id_genus", "epithet", "infraspecific", "id_author"]
    ),
    # Several sources share this table, and each may have a row at the same source position.
    UniqueKey(
        "occurrence_origin",
        "occurrence",
        [*ORIGIN_COLUMNS, "origin_source"],
        scope=HAS_ORIGIN,
    ),
]
FOREIGN_KEYS = [
    ForeignKey(
        f"{table}.{column}",
        table,
        column,
        _PARENT_TABLE_OVERRIDES.get((table, column), column.removeprefix("id_")),
    )
    for table, table_schema in TABLES.items()
    for column in table_schema.names
    if column.startswith("id_") or (table, column) in _PARENT_TABLE_OVERRIDES
]


def get_constraints(tables: Collection[str]) -> list[Constraint]:
    """Return the primary, natural and foreign key constraints on the given tables."""
    return [
        key
        for key in (*PRIMARY_KEYS, *NATURAL_KEYS, *FOREIGN_KEYS)
        if key.table in tables
    ]


def staging_table(source: str) -> str:
    return f"staging_{source}"


def clean_table(source: str) -> str:
    return f"clean_{source}"


def rejected_table(source: str) -> str:
    return f"rejected_{source}"
