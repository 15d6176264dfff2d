"""Terms and codes used in the sheets. They are data values, so they stay in Portuguese."""

from __future__ import annotations

from leafledger.functions.text import RewriteRule

# Code lookups from the bryophyte sheet's legends.
PHYLA = {"M": "Musgos", "H": "Hepáticas"}
SUBSTRATES = {
    "RZ": "Raiz de árvore",
    "S": "Solo",
    "TD": "Tronco em decomposição",
    "TV": "Tronco vivo",
    "A": "Artificial",
}
IDENTIFICATION_STATUSES = {
    1: "Identificada",
    2: "Parcialmente Identificada",
    3: "Dúvida",
}

# Delimiters for multi-valued cells.
SUBSTRATE_SEPARATOR = "+"
REMARK_SEPARATOR = ";"
PLACE_SEPARATOR = ","

# Darwin Core terms for dried collections and for living trees.
PRESERVED_SPECIMEN = "PreservedSpecimen"
LIVING_SPECIMEN = "LivingSpecimen"

# IUCN threat categories. 'NA' (not applicable) is a real category, not a missing value.
CONSERVATION_CODES = ("NE", "LC", "NT", "VU", "EN", "NA")
THREATENED_CODES = ("VU", "EN")
DEFAULT_CONSERVATION_CODE = "NA"

# Placeholder values treated as null.
PLACEHOLDERS = ("", "n/a", "-", "sem identificação", "sem observações registradas")
FAMILY_NULL_TOKENS = ("-",)
BED_NAME_NULL_TOKENS = ("na", "NA", "sem id", "SEM ID")
BED_VALUE_NULL_TOKENS = ("na", "sem id")
PLACE_NULL_TOKENS = ("na", "nA", "Na", "NA")

# Lowercase spellings of a plant's origin and endemism, mapped to their canonical values.
ORIGIN_SYNONYMS = {"exótico": "Exótica", "exótica": "Exótica"}
ENDEMISM = {
    "sim": True,
    "s": True,
    "endêmica": True,
    "não": False,
    "nao": False,
    "n": False,
    "não endêmica": False,
}

# Tag numbers known to have been entered in the height column by mistake.
MISTYPED_HEIGHTS = (15124, 15125)

# Rules that normalize field shorthand in remarks, applied in order. Word boundaries are ASCII-only.
_SPACE = r"[\t\n\f\r ]"
REMARK_RULES = (
    RewriteRule(r"poste de cimento", "cimento"),
    RewriteRule(rf"cimento de placa[^;]*pau(?:{_SPACE}|-)?brasil", "cimento"),
    RewriteRule(rf"acro{_SPACE}*\[{_SPACE}*fotos{_SPACE}*\]", "acro"),
    RewriteRule(r"(?<!\w)acro(?!\w)", "acrocárpico"),
    RewriteRule(r"(?<!\w)pleuro(?!\w)", "pleurocárpico"),
    RewriteRule(rf"(?<!\w)c{_SPACE}*+(?:[./]{_SPACE}*+)?esp(?!\w)", "com esporófito"),
)

# Strip the first footnote marker after plot 4, since it is not part of the plot code.
PLOT_RULES = (RewriteRule(r"(?s)\A(.*?4)\*", "$1"),)
