"""The workbook sheets that feed each source, and their header-to-column mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Layout:
    """A source's layout: sheets of one workbook ``kind`` that share a header-to-column mapping.

    With ``keep_all``, no header is required and every column is staged under its original header;
    the mapping is then applied only during cleaning.
    """

    source: str
    kind: str
    sheets: Sequence[str]
    headers: Mapping[str, str]
    keep_all: bool = False

    @property
    def cells(self) -> list[str]:
        return list(self.headers.values())

    @property
    def required_headers(self) -> list[str]:
        return [] if self.keep_all else list(self.headers)


# Sheet names and headers exactly as they appear in the gardens' workbooks.
BRYOPHYTES = Layout(
    "bryophytes",
    "bryophyte",
    ["Briófitas"],
    {
        "Parcela": "plot",
        "Amostra": "sample",
        "StatusIdentificacao*": "identification_status",
        "Filo": "phylum",
        "Família": "family",
        "Gênero": "genus",
        "Espécie": "epithet",
        "Autor": "author",
        "Forma de Vida": "life_form",
        "Substrato": "substrate",
        "Observações": "remark",
    },
)
CITATIONS = Layout(
    "citations",
    "arboretum",
    ["Monografia", "Livro", "Catálogo"],
    {"Família": "family", "Espécie": "species_raw", "Quant": "quantity"},
)
SPECIMENS = Layout(
    "specimens",
    "arboretum",
    ["Espécimes"],
    {
        "Família": "family",
        "Espécie": "species_raw",
        "N° de registro": "registration_number",
        "Setor": "sector",
        "Descrição da localização": "location_description",
        "Estado reprodutivo": "reproductive_status",
    },
)
BED_INVENTORY = Layout(
    "bed_inventory",
    "arboretum",
    ["Canteiro"],
    {
        "Família": "family",
        "Espécie": "species_raw",
        "Origem": "origin",
        "Domínio fitogeográfico": "phytogeographic_domain",
        "Categoria CNCFlora": "conservation_status",
        "Numeração lacre": "registration_number",
        "Localização canteiro": "sector_location",
        "Altura (m)": "height",
    },
    keep_all=True,
)
CHECKLIST = Layout(
    "checklist",
    "checklist",
    ["Lista"],
    {
        "Família": "family",
        "Espécie": "species_raw",
        "Distribuição": "origin",
        "Domínios Fitogeográficos": "phytogeographic_domain",
        "Grau de Ameaça": "conservation_status",
        "Endemismo": "endemism",
        "Distribuição geográfica": "distribution",
    },
)
TREE_CENSUS = Layout(
    "tree_census",
    "field_study",
    ["Censo"],
    {
        "Família": "family",
        "Espécie": "species_raw",
        "Lacre": "registration_number",
        "Setor": "sector",
        "Altura (m)": "height",
        "DAP (cm)": "diameter",
    },
)
FLOWER_VISITS = Layout(
    "flower_visits",
    "field_study",
    ["Polinizadores"],
    {
        "Família": "family",
        "Espécie": "species_raw",
        "Setor": "sector",
        "Visitante": "pollinator",
        "Visitas": "visits",
    },
)

# Listed in load order, which determines the ids shared across sources.
CORE_LAYOUTS = (BRYOPHYTES, CITATIONS, SPECIMENS)
COLLECTION_LAYOUTS = (*CORE_LAYOUTS, BED_INVENTORY)
FIELD_STUDY_LAYOUTS = (TREE_CENSUS, FLOWER_VISITS)
LAYOUTS = {
    layout.source: layout
    for layout in (*COLLECTION_LAYOUTS, CHECKLIST, *FIELD_STUDY_LAYOUTS)
}
