"""Normalize and parse scientific names, and flag which can be reconciled across sources."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.frames import ColumnOrName, with_column_evaluated_once, with_expressions
from leafledger.functions.text import (
    WHITESPACE_CHAR_CLASS,
    empty_to_null,
    null_to_empty,
    squeeze,
    trim,
    clean_unless_matches,
)

# Grammar for raw names. Deliberately permissive: questionable names are kept, not rejected.
LETTER = "[A-Za-zÀ-ÿ]"
GENUS = "[A-ZÀ-Ý][a-zà-ÿ]++"
QUALIFIER = "cf|aff"
UNKNOWN_EPITHET = r"sp\.?"
EPITHET = "[a-zà-ÿ×]++"
RANKS = ("var.", "subsp.", "f.", "forma")
RANKED_EPITHET = "[A-Za-zà-ÿ-]++"
LOCAL_LABEL = "(?iu:morfo-esp[ée]cie) [0-9]++"

# A space just inside parentheses, or beside the hyphen of initials such as 'K. - L.'.
_EXTRA_SPACE_PATTERN = (
    rf" (?:(?=\))|(?<=\( )|(?=-)(?<={LETTER}\. )|(?<=- )(?<={LETTER}\. ?- ))"
)
# Latin words without hyphens, with single spaces between them and none just inside parentheses.
_ALREADY_NORMALIZED_PATTERN = r"\A(?:[.-~!-,¡-ÿ]++(?:(?<!\() (?!\)))?+)*+(?<! )\z"

# The name prefix is a bare genus, everything up to the end of the epithet, or a local label.
_NAME_PREFIX_PATTERN = (
    rf"\A(?:{GENUS}(?:(?=(?: {UNKNOWN_EPITHET})?\z)|(?: (?:{QUALIFIER})\.?)? {EPITHET})"
    rf"|{LOCAL_LABEL}\z)"
)
_RANK_SPLIT_PATTERN = rf"\A(.*?)(?<![\p{{L}}\p{{N}}_])((?:{'|'.join(map(re.escape, RANKS))}) {RANKED_EPITHET})(.*)"

_TOKEN_END = rf"\.?(?:[{WHITESPACE_CHAR_CLASS}]++|\z)"
_ABBREVIATED_NAME_PATTERN = (
    rf"(?s)\A(?:(?!(?:{QUALIFIER}){_TOKEN_END})[^{WHITESPACE_CHAR_CLASS}.]++\.)?[{WHITESPACE_CHAR_CLASS}]*+"
    rf"(?:({QUALIFIER}){_TOKEN_END})?(?:{UNKNOWN_EPITHET}\z)?(.*)"
)


def normalize_name_text(name: ColumnOrName) -> Column:
    """Collapse whitespace, and remove spaces just inside parentheses and in hyphenated initials."""
    return clean_unless_matches(
        name,
        _ALREADY_NORMALIZED_PATTERN,
        F.regexp_replace(squeeze(name), _EXTRA_SPACE_PATTERN, ""),
    )


def parse_taxon_names(df: DataFrame, column: str = "species_raw") -> DataFrame:
    """Parse full scientific names into their components.

    Adds ``name_raw``, ``name_normalized``, ``genus``, ``epithet``, ``infraspecific``, ``author``,
    ``identification_qualifier`` and ``parse_status``, which is 'ok', 'genus_only',
    'morphospecies' (a local label such as 'Morfo-Espécie 3') or 'unparseable'.
    """
    df = df.withColumns(
        {
            "name_raw": null_to_empty(trim(column)),
            "name_normalized": null_to_empty(normalize_name_text(column)),
        }
    )
    df = with_column_evaluated_once(
        df, "_head", F.regexp_extract("name_normalized", _NAME_PREFIX_PATTERN, 0)
    )
    df = with_expressions(
        df,
        parse_status="""CASE WHEN _head = '' THEN 'unparseable'
                             WHEN contains(_head, '-') THEN 'morphospecies'
                             WHEN contains(_head, ' ') THEN 'ok'
                             ELSE 'genus_only' END""",
        _tail="if(contains(_head, ' '), substr(name_normalized, length(_head) + 1), '')",
    )
    # Few names have a rank, so a substring check skips the regex for most rows.
    may_have_rank = " OR ".join(f"contains(_tail, '{rank} ')" for rank in RANKS)
    before_rank, rank, after_rank = (
        f"nullif(trim(regexp_extract(_tail, r'{_RANK_SPLIT_PATTERN}', {group})), '')"
        for group in (1, 2, 3)
    )
    df = with_expressions(
        df,
        genus="if(parse_status IN ('ok', 'genus_only'), substring_index(_head, ' ', 1), NULL)",
        epithet="if(parse_status = 'ok', substring_index(_head, ' ', -1), NULL)",
        infraspecific=f"if({may_have_rank}, {rank}, NULL)",
        identification_qualifier="""if(substring_index(_head, ' ', 2) = _head, NULL,
                                       btrim(split_part(_head, ' ', 2), '.') || '.')""",
    )
    author = f"if(infraspecific IS NULL, nullif(trim(_tail), ''), coalesce({after_rank}, {before_rank}))"
    return with_expressions(df, author=author).drop("_head", "_tail")


def split_epithets(df: DataFrame, column: str = "epithet") -> DataFrame:
    """Parse abbreviated names such as 'L. cf. flava'.

    Sets ``epithet``, which is null for 'sp.', and ``identification_qualifier``.
    """
    df = with_column_evaluated_once(df, "_typed", trim(column))
    qualifier, epithet = (
        f"regexp_extract(_typed, r'{_ABBREVIATED_NAME_PATTERN}', {n})" for n in (1, 2)
    )
    may_be_qualified = " OR ".join(
        f"contains(_typed, '{word}')" for word in QUALIFIER.split("|")
    )
    return with_expressions(
        df,
        epithet=f"nullif({epithet}, '')",
        identification_qualifier=f"if({may_be_qualified}, nullif({qualifier}, '') || '.', NULL)",
    ).drop("_typed")


def strip_qualifiers(df: DataFrame, qualifier_column: str) -> DataFrame:
    """Trim ``epithet`` and strip all leading qualifiers.

    The first qualifier is written to ``qualifier_column`` with a trailing dot.
    """
    trimmed = trim("epithet")
    qualifier_pattern = rf"({QUALIFIER}){_TOKEN_END}"
    qualifier = empty_to_null(F.regexp_extract(trimmed, rf"\A{qualifier_pattern}", 1))
    return df.withColumns(
        {
            "epithet": F.regexp_replace(trimmed, rf"\G{qualifier_pattern}", ""),
            qualifier_column: F.concat(qualifier, F.lit(".")),
        }
    )


def may_be_local_label(column: str) -> Column:
    """Return a cheap prefilter that excludes nearly all raw names that are not local labels."""
    return F.contains(column, F.lit("-")) & F.rlike(
        squeeze(column), F.lit(rf"\A{LOCAL_LABEL}")
    )


def binomial() -> Column:
    """Concatenate ``genus`` and ``epithet``; null if either is null."""
    return F.expr("genus || ' ' || epithet")


def flag_reconcilable(parsed_df: DataFrame) -> DataFrame:
    """Add ``reconcile_across_sources``, false for names only meaningful within their own sheet.

    A local label is used as the epithet, so that its row still maps to a distinct species.
    """
    local_statuses = "'morphospecies', 'unparseable', 'total_row'"
    return with_expressions(
        parsed_df,
        epithet="if(parse_status = 'morphospecies', name_normalized, epithet)",
        reconcile_across_sources=f"(parse_status IN ({local_statuses})) IS NOT TRUE",
    )


def scope_local_keys(
    df: DataFrame, column: str, flag_column: str, scope: Column
) -> DataFrame:
    """Append ' [scope]' where ``flag_column`` is false, so the key cannot match across scopes."""
    scoped = F.concat(df[column], F.lit(" ["), scope, F.lit("]"))
    return df.withColumn(column, F.when(df[flag_column], df[column]).otherwise(scoped))
