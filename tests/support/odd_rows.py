"""Synthetic input tables with deliberately malformed and edge-case values."""

import random

from tests.support.tables import timestamp_at, append_input_file

BLANKS = [None, None, "", " ", "\t\n", "\xa0", "\x1c\N{IDEOGRAPHIC SPACE}"]
PADDING = ["", "", "", "", " ", "\t", "\xa0", "\x85", "\N{LINE SEPARATOR}"]
FILES = [
    "a.xlsx",
    "B.xlsx",
    "Área 1.xlsx",
    "\N{FULLWIDTH TILDE}.xlsx",
    "\N{DECIDUOUS TREE}.xlsx",
]
FAMILIES = [
    "Fabaceae",
    "Moraceae",
    "FABACEAE",
    "Myrt  aceae",
    "-",
    "na",
    "Na",
    "SEM ID",
    "N/A",
]
NAMES = [
    *["Inga vera Willd."] * 8,
    *[
        "Inga vera Willd",
        "Inga vera L.",
        "Inga verra",
        "Inga fera",
        "Ingá vero",
        "Inga veraxy",
    ],
    *[
        "Inga cf vera",
        "Inga aff. vera ( L. ) K. - L. Mart.",
        "Inga cf.",
        "Inga cf. Vera",
        "Inga cf cf",
    ],
    *[
        "Inga",
        "Inga sp",
        "Inga sp.",
        "Inga sp. 1",
        "Inga spp.",
        "Inga cf. sp.",
        "inga vera",
        "INGA",
    ],
    *[
        "Ficus elastica Roxb.",
        "Ficus  elastica\xa0Roxb.",
        "Ficus microcarpa L. f. var. nitida",
    ],
    *[
        "Ficus alba (L.) Sm. var. alba",
        "Ficus alba subsp. a-b Sm.",
        "Ficus alba évar. x",
        "Ficus alba.f. b",
    ],
    *[
        "Ficus alba forma",
        "Ficus alba plataforma x forma Y",
        "Ficus × alba",
        "Ficus rosa-alba L.",
    ],
    *[
        "Morfo-Espécie 1",
        "MORFO-ESPÉCIE  02",
        "morfo-especie 3",
        "Morfo-Espécie",
        "Morfo-Espécie 1a",
    ],
    *[
        "Inga\N{COMBINING ACUTE ACCENT} vera",
        "Árvore grande " + "e alta " * 400,
        "???",
        "sem id",
        "NA",
    ],
]
TAGS = [
    *[
        "0015",
        "15",
        "0000",
        "LACRE AZUL 0015",
        "azul-16",
        "Azul - 17 azul 18",
        "AZUL x AZUL19",
    ],
    *[
        "RBRv20",
        "rbrv  21",
        "RBRv20 (LACRE AZUL 0015)",
        "RBRv21 azul 16",
        "RBRv21 azul 17",
        "RBRv000 azul 15",
    ],
    *["RBRv22 caído", "n/A", "Na", "12-34", "\N{ARABIC-INDIC DIGIT THREE}"],
]
SECTORS = [
    "Q1",
    "Q1",
    "q1",
    "3.0",
    "3",
    "-3.0",
    "3.00",
    "Q  2",
    "n/a",
    "Sem Identificação",
]
QUANTITIES = [
    "1",
    "2",
    "3",
    "0",
    "-2.5",
    "+.5",
    "4.",
    "1e2",
    "1e999",
    "NaN",
    "1,5",
    "1d",
    "0x1p3",
    "dez",
]
HEIGHTS = [
    "2,5",
    "3",
    "2.75",
    "4",
    "3,5",
    "250",
    "0",
    "-1",
    "0,1",
    "15124",
    "15125,0",
    "alta",
    "1,2,3",
]
REMARKS = [
    *[
        "acro; c/ esp;acro",
        "ACRO [ fotos ]",
        "macro; pleuro_1;pleuro",
        "c/ espécie",
        "c . esp; cesp;c  esp",
    ],
    *[
        "Poste de cimento",
        "cimento de placa do pau-brasil e pau brasil x; paubrasil",
        ";;",
        "Área;zona",
    ],
]
PLACES = [
    "Brasil",
    "BRASIL, peru",
    "Bahia,  São   Paulo",
    "na, ,NA",
    "Lima,trópicos",
    "Órfão",
    "Geórgia",
]

GAZETTEER = [
    (1, "country", "Brasil"),
    (2, "country", "Peru", 1),
    (3, "state", "Bahia", 1),
    (4, "state", "São Paulo", 1),
    (5, "state", "Lima", 2),
    (6, "state", "Órfão", 99),
    (7, "state", "Geórgia", 1),
    (8, "country", "GEÓRGIA"),
    (9, "country", "Chile"),
    (10, "plot", "1", None, None),
    (11, "plot", "1", None, "1° 2' 3\"S 4° 5' 6\"O"),
    (12, "plot", "4", None, "1° 2' 4.5\"S 4° 5' 7\"O"),
]
REGISTER = [
    (1, "Inga vera", "L.", None, 2),
    (2, "Inga vera", "Willd.", None, None),
    (3, "Inga fera", None, None, 4),
    (4, "Inga mera", None, None, 1),
    (5, "Ficus alba", None, None, 5),
    (6, "Ficus elastica", None, None, 7),
    (7, "Ficus elastika", None, None, 99),
    (8, "Ficus rosa", None, None, 5),
    (9, "Inga verda", None, None, None),
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    choice = rng.choice

    def make_cell(values, blank_rate=0.15):
        if rng.random() < blank_rate:
            return choice(BLANKS)
        return choice(PADDING) + choice(values) + choice(PADDING)

    def make_staged_rows(sheets, n_rows, make_cells):
        positions = [
            (f, s, row)
            for f in FILES
            for s in sheets
            for row in range(2, 120 // len(sheets))
        ]
        return [
            (*position, *make_cells(), timestamp_at(choice(range(99))))
            for position in rng.sample(positions, n_rows)
        ]

    def make_specimen():
        details = make_cell(["perto  do lago", "-"], 0.6), make_cell(
            ["Adulto", "adulto", "N/A"]
        )
        return (
            make_cell(FAMILIES),
            make_cell(NAMES),
            make_cell(TAGS),
            make_cell(SECTORS),
            *details,
        )

    def make_bryophyte():
        return (
            make_cell(["1", "4*", "14*4*", "aleat"], 0.95),
            make_cell(["1", "+2", "007", "-3", "9223372036854775807"], 0.8),
            make_cell(["1", "2", "+3", "4", "-1"]),
            make_cell(["M", "h", "Musgos", "X"]),
            make_cell(FAMILIES),
            make_cell(["Bryum", "Inga", "Sphagnum x"], 0.3),
            make_cell(
                [
                    "B. alba",
                    "vera",
                    "cf.alba",
                    "B.cf alba",
                    "aff.",
                    "B. sp.",
                    "cf cf x",
                    "a b. c",
                    ".x",
                    "affinis",
                ]
            ),
            make_cell(["L.", "L", "Willd."]),
            make_cell(["tufo", "Tufo", "trama"]),
            make_cell(["RZ", "s + rz+S", "Solo+S", "x  y+x y", "+", "TD+zz+zz"], 0.7),
            make_cell(REMARKS, 0.4),
        )

    def make_citation():
        if rng.random() < 0.15:
            return choice(BLANKS), choice(BLANKS), make_cell(["0", "1", "2", "3"])
        return make_cell(FAMILIES, 0.8), make_cell(NAMES), make_cell(QUANTITIES)

    def make_species_cells():
        origin = make_cell(["Nativa", "EXÓTICO", "exotica", "Sem Id"], 0.4)
        biomes = make_cell(
            ["Mata, Cerrado", "cerrado,\xa0Mata,,nA", "NA", "sem id, Pampa"]
        )
        return (
            make_cell(FAMILIES),
            make_cell(NAMES),
            origin,
            biomes,
            make_cell(["vu", "EN", "lc", "na", "cr"], 0.5),
        )

    specimens = make_staged_rows(["Espécimes"], 300, make_specimen)
    edits = [
        (
            n,
            choice(FILES),
            "Espécimes",
            choice([2, 3, 4, 5, 200]),
            *make_specimen(),
            timestamp_at(n % 7 * 9),
            timestamp_at(n % 90),
        )
        for n in range(80)
    ]
    edits += [
        (100 + n, *row[:-1], timestamp_at(1), timestamp_at(25))
        for n, row in enumerate(specimens[:5])
    ]
    totals = [
        ("t.xlsx", "T", 2, "Fabaceae", "Inga vera", "2"),
        ("t.xlsx", "T", 3, " ", None, "2.0"),
    ]
    totals += [("u.xlsx", "U", 2, None, "Inga vera", None)]

    ids = [None, *range(1, 9), 77]
    taxon_names = {
        "phylum": ["Musgos", None],
        "family": ["Fabaceae", "Moraceae", None],
        "genus": ["Inga", "Ficus", "", None],
        "author": ["Willd.", "L.", "-", None],
        "species": ["vera", "elastica", " SP.", "cf. vera", "aff", "N/A", None],
    }
    tables = {
        "specimen_rows": specimens,
        "specimen_edits": edits + edits[:9] + edits[:3],
        "bryophyte_rows": make_staged_rows(["Briófitas"], 300, make_bryophyte),
        "citation_rows": make_staged_rows(["Livro", "Catálogo", ""], 300, make_citation)
        + [(*r, timestamp_at(0)) for r in totals],
        "bed_rows": make_staged_rows(
            ["Canteiro"],
            200,
            lambda: (
                *make_species_cells(),
                make_cell(TAGS),
                make_cell(SECTORS),
                make_cell(HEIGHTS),
            ),
        ),
        "checklist_rows": make_staged_rows(
            ["Lista"],
            80,
            lambda: (
                *make_species_cells(),
                make_cell(["S", "NÃO", "talvez"]),
                make_cell(PLACES),
            ),
        ),
        "stored_taxa": [
            (
                n,
                rank,
                choice(ids),
                choice(ids),
                choice(names),
                choice([None, None, None, "", "var. alba"]),
            )
            for rank, names in taxon_names.items()
            for n in range(1, 60 if rank == "species" else 8)
        ],
        "stored_occurrences": [
            (
                3 * n,
                choice(ids),
                choice(["LivingSpecimen", "PreservedSpecimen", "livingspecimen", None]),
                choice([*FILES, "gone.xlsx", f"only {n}.xlsx", None]),
                choice(["Espécimes", "Espécimes", "", None]),
                choice([None, *range(2, 9)]),
                choice([None, None, "", "cf."]),
            )
            for n in range(200)
        ],
        "stored_satellites": [
            (
                3 * n,
                subtype,
                make_cell(["1"]),
                1,
                make_cell(SECTORS),
                make_cell(TAGS),
                1.5,
            )
            for n in range(210)
            for subtype in rng.sample(
                ["bryophyte", "arboretum", "other"], choice([0, 1, 1, 1, 2])
            )
        ],
        "resent_specimens": [
            (file, sheet, row + 1, *cells)
            for file, sheet, row, *cells in specimens[::2]
            if file == specimens[0][0]
        ],
        "gazetteer": GAZETTEER,
        "name_register": REGISTER,
    }
    for name, records in tables.items():
        append_input_file(folder, name, records[::2])
        append_input_file(folder, name, records[1::2])
