"""Column expressions for whitespace normalization, placeholder values and regex rewrite rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafledger.frames import ColumnOrName, as_column, quoted

# Whitespace control characters and Unicode separators. Spark's built-in `trim` and `\s` miss most
# of them, and pasted cells often contain non-breaking spaces.
_SEPARATORS = (
    chr(code) for code in range(0x3001) if category(chr(code)).startswith("Z")
)
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85" + "".join(_SEPARATORS)
WHITESPACE_CHAR_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Matches Latin-1 words separated by single spaces.
_NORMALIZED_WHITESPACE_PATTERN = r"\A(?:[!-~¡-ÿ]++ ?+)*+(?<! )\z"


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    if isinstance(text, Column):
        return F.btrim(text, F.lit(WHITE_SPACE))
    # Fast path: most values start and end in visible ASCII, and checking two bytes is far cheaper.
    col_sql = quoted(text)
    last_byte = f"substr(binary({col_sql}), -1)"
    is_trimmed = f"{col_sql} >= '!' AND {col_sql} < '~' AND {last_byte} >= X'21' AND {last_byte} < X'7E'"
    return F.expr(f"if({is_trimmed}, {col_sql}, btrim({col_sql}, '{WHITE_SPACE}'))")


def squeeze(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of internal whitespace to a single space."""
    normalized = F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHAR_CLASS}]+", " "))
    return clean_unless_matches(text, _NORMALIZED_WHITESPACE_PATTERN, normalized)


def clean_unless_matches(text: ColumnOrName, pattern: str, cleaned: Column) -> Column:
    """Skip cleaning if the text matches ``pattern``; an anchored match is cheaper than a search."""
    return F.when(~F.rlike(text, F.lit(pattern)), cleaned).otherwise(as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if it is blank."""
    return empty_to_null(trim(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return F.equal_null(null_to_empty(trim(text)), F.lit(""))


def is_token(text: Column, tokens: Iterable[str], *, ignore_case: bool) -> Column:
    """Check whether the entire text equals one of ``tokens``."""
    if ignore_case:
        return F.lower(text).isin([token.lower() for token in tokens])
    return text.isin(list(tokens))


def letters_and_numbers(text: ColumnOrName) -> Column:
    """Remove non-alphanumeric characters, preserving case and accented letters."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


@dataclass(frozen=True)
class RewriteRule:
    """A Java regex substitution. The replacement can reference capture groups, such as ``$1``."""

    pattern: str
    replacement: str
    ignore_case: bool = True

    @property
    def flags(self) -> str:
        if not self.ignore_case:
            return ""
        return "(?i)" if self.pattern.isascii() else "(?iu)"


def apply_rewrite_rules(text: Column, rules: Iterable[RewriteRule]) -> Column:
    """Apply the rules in order, each to the output of the previous one."""
    for rule in rules:
        text = F.regexp_replace(text, rule.flags + rule.pattern, rule.replacement)
    return text
