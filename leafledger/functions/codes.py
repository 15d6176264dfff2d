"""Column expressions for code lookups, category normalization and multivalued cells."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafledger.frames import ColumnOrName
from leafledger.functions.text import null_to_empty, trim


def lookup_value(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up a key in a literal map, returning null if it is missing."""
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, key)


def decode_codes(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Map a trimmed, uppercased code to its label. Unknown codes are only trimmed."""
    trimmed = trim(code)
    return F.coalesce(lookup_value(F.upper(trimmed), mapping), trimmed)


def canonicalize_categories(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Map synonyms, keyed in lowercase, to their canonical label. Other values are only trimmed."""
    trimmed = trim(text)
    return F.coalesce(lookup_value(F.lower(trimmed), synonyms), trimmed)


def split_multivalued(
    text: ColumnOrName,
    separator: str,
    parse_item: Callable[[ColumnOrName], Column] = trim,
) -> Column:
    """Split a cell into distinct, trimmed, non-empty items, in first-seen order."""
    split_items = F.array_distinct(
        F.transform(F.split(text, re.escape(separator)), parse_item)
    )
    # Higher-order functions are interpreted, so skip them in the common case of at most one item.
    single_item = F.array(null_to_empty(parse_item(text)))
    return F.array_remove(
        F.when(F.contains(text, F.lit(separator)), split_items).otherwise(single_item),
        "",
    )


def split_decode_multivalued(
    text: ColumnOrName, separator: str, mapping: Mapping[str, str]
) -> Column:
    """Split a cell of codes, decode each one, then deduplicate the decoded values."""
    return split_multivalued(text, separator, lambda code: decode_codes(code, mapping))
