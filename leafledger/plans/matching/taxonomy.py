"""Detect taxa that may be duplicated or mislinked because the store matches keys by exact text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.functions.text import letters_and_numbers
from leafledger.model.store import GENUS
from leafledger.operators.dimensions import first_seen_distinct
from leafledger.operators.joins import lookup
from leafledger.operators.ordered import number_rows
from leafledger.plans.loading.taxa import LOAD_ORDER
from leafledger.runtime import materialize

_NAME_COLUMNS = ("genus", "epithet", "infraspecific")
_MOST_COMMON_AUTHOR_EXPR = "min_by(author, struct(-n_rows, author)) AS commonest_author"

# A typo is at most two edits, with no more than one edit per this many letters.
_LETTERS_PER_TYPO = 5
# Shorter strings, such as 'L.', are treated as distinct authors rather than abbreviations.
_MIN_ABBREVIATION_LENGTH = 3
# The suffix 'f.' or 'fil.' stands for filius (son), which denotes a different botanist.
_FILIUS_PATTERN = r"(?<=\p{L})[.\s]++f(?:il(?:ius)?)?(?!\p{L})"


def author_variant_report(species: DataFrame) -> DataFrame:
    """List the taxa that have multiple author spellings, and therefore multiple species ids.

    ``species`` has one row per species key with a non-null author, along with its ``n_rows``.
    """
    normalized_author = letters_and_numbers("author")
    taxa = species.groupBy(*_NAME_COLUMNS).agg(
        F.expr("count(1) AS n_spellings"),
        F.expr("array_join(sort_array(collect_list(author)), '|') AS authors"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(_MOST_COMMON_AUTHOR_EXPR),
        (F.min(normalized_author) == F.max(normalized_author)).alias(
            "only_punctuation"
        ),
    )
    return taxa.filter("n_spellings > 1")


def classify_author_variants(species: DataFrame) -> DataFrame:
    """Classify how each variant spelling of a taxon's author differs from the most common one.

    The ``variant_class`` is 'punctuation' (spacing, punctuation or case only), 'incomplete' (one
    omits authors or initials of the other, or abbreviates it), 'typo' or otherwise 'conflict'.
    A father and son (filius) count as a conflict, as do the same authors in a different order.
    """
    spellings = materialize(species, "spellings")
    most_common = spellings.groupBy(*_NAME_COLUMNS).agg(
        F.expr(_MOST_COMMON_AUTHOR_EXPR)
    )
    variants = lookup(spellings, most_common, _NAME_COLUMNS, ["author"]).filter(
        "author <> commonest_author"
    )
    return variants.withColumn(
        "variant_class", _classify_variant("author", "commonest_author")
    )


def _classify_variant(*author_columns: str) -> Column:
    authors = [
        F.lower(F.regexp_replace(column, _FILIUS_PATTERN, "filius"))
        for column in author_columns
    ]
    left, right = map(letters_and_numbers, authors)
    tokens = [
        F.regexp_extract_all(author, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        for author in authors
    ]
    # array_intersect preserves the order of its first argument, so this check is order-sensitive.
    subset_checks = [
        F.array_intersect(a, b) == F.array_distinct(b)
        for a, b in (tokens, tokens[::-1])
    ]
    is_token_subset = subset_checks[0] | subset_checks[1]
    max_edit_distance = F.least(
        F.lit(2), F.greatest(F.length(left), F.length(right)) / _LETTERS_PER_TYPO
    )
    is_long_enough = (
        F.least(F.length(left), F.length(right)) >= _MIN_ABBREVIATION_LENGTH
    )
    same_generation = left.contains("filius") == right.contains("filius")
    is_abbreviation = (
        is_long_enough
        & same_generation
        & (left.startswith(right) | right.startswith(left))
    )
    return (
        F.when(left == right, "punctuation")
        .when(is_token_subset, "incomplete")
        .when(F.levenshtein(left, right, 2).between(1, max_edit_distance), "typo")
        .when(is_abbreviation, "incomplete")
        .otherwise("conflict")
    )


def genus_family_conflicts(mentions: DataFrame) -> DataFrame:
    """List the genera that are assigned to multiple families.

    Species link to the genus entry that was added last. ``mislinked`` flags a genus when the family
    of that entry is not the most frequent family among its rows.
    """
    entries = first_seen_distinct(
        mentions.filter(GENUS.is_named), GENUS.key, LOAD_ORDER, "n_rows"
    )
    entries = number_rows(materialize(entries, "genera"), LOAD_ORDER, "id")
    majority_sort_key = "if(family IS NULL, NULL, struct(-n_rows, family))"
    genera = entries.groupBy("genus").agg(
        F.expr("count(1) AS n_entries"),
        F.expr("max(id) AS id_genus"),
        F.expr("max_by(family, id) AS linked_family"),
        F.expr(f"min_by(family, {majority_sort_key}) AS majority_family"),
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"min_by(n_rows, {majority_sort_key}) AS n_majority"),
    )
    is_mislinked = F.expr("linked_family IS DISTINCT FROM majority_family")
    return genera.filter("n_entries > 1").withColumn("mislinked", is_mislinked)
