"""Resolve misspelt and outdated species names. ``counts`` holds ``n_rows`` per ``binomial``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import Tables, union_with_tag, with_expressions
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.graph import connected_components, resolve_chains
from leafledger.operators.joins import lookup
from leafledger.operators.merge import earliest_per_key
from leafledger.operators.names import (
    EPITHET,
    GENUS,
    QUALIFIER,
    binomial,
    parse_taxon_names,
)
from leafledger.operators.spelling import one_edit_links, within_two_edits
from leafledger.plans.cleaning.binomials import count_binomials, with_binomial
from leafledger.runtime import in_parallel, materialize


def correct_taxon_names(counts: DataFrame, register: DataFrame) -> DataFrame:
    """Suggest the closest published name for each name, within an edit distance of two.

    The ``verdict`` is 'listed', 'corrected', 'ambiguous' (several candidates tie) or 'unlisted'.
    """
    published = register.select("binomial").distinct()
    names = counts.join(
        published.withColumn("is_listed", F.lit(True)), "binomial", "left"
    )
    names = materialize(names, "names")
    fuzzy_matches = within_two_edits(
        names.filter("is_listed IS NULL").select("binomial"), published
    )
    exact_matches = names.filter("is_listed").selectExpr("binomial", "binomial", "0")
    per_distance = (
        fuzzy_matches.union(exact_matches)
        .groupBy(F.expr("text AS binomial"), "distance")
        .agg(F.expr("min(word) AS suggestion"), F.expr("count(1) AS n_candidates"))
    )
    closest = earliest_per_key(per_distance, ["binomial"], ["distance"])
    return names.join(closest, "binomial", "left").selectExpr(
        "binomial",
        "n_rows",
        "suggestion",
        "distance",
        "coalesce(n_candidates, 0) AS n_candidates",
        """CASE WHEN distance IS NULL THEN 'unlisted'
                WHEN distance = 0 THEN 'listed'
                WHEN n_candidates = 1 THEN 'corrected'
                ELSE 'ambiguous' END AS verdict""",
    )


def apply_name_corrections(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    """Correct the names that have a single closest published match, before cleaning.

    Qualifier, rank and author are preserved. The original value is kept as ``typed_name``.
    """
    unambiguous = corrections.filter("verdict = 'corrected'").select(
        "binomial", "suggestion"
    )
    return _apply_spelling_corrections(staged, unambiguous).drop("suggestion")


def correct_sources(
    staged: Tables, register: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Correct names in all sources with a ``species_raw`` column, and list the corrected rows.

    Only the genus and epithet of a suggestion are applied, and only if it has both.
    """
    species_sources = {
        source: df for source, df in staged.items() if "species_raw" in df.columns
    }
    corrections = correct_taxon_names(
        count_binomials(*species_sources.values()), register
    )
    corrections = parse_taxon_names(
        corrections.filter("verdict = 'corrected'"), "suggestion"
    )
    corrections = corrections.select(
        "binomial", binomial().alias("suggestion")
    ).dropna()
    corrections = materialize(corrections, "corrections")
    corrected = {
        source: _apply_spelling_corrections(df, corrections)
        for source, df in species_sources.items()
    }
    tasks = (partial(materialize, df, "respelt") for df in corrected.values())
    corrected = dict(
        zip(corrected, in_parallel(register.sparkSession, tasks), strict=True)
    )
    changed_rows = union_with_tag(corrected, "source").dropna(subset="suggestion")
    return (
        {
            source: corrected.get(source, df).select(*df.columns)
            for source, df in staged.items()
        },
        changed_rows.select("source", *POSITION_COLUMNS, "typed_name", "species_raw"),
    )


def _apply_spelling_corrections(staged: DataFrame, corrections: DataFrame) -> DataFrame:
    rows = lookup(with_binomial(staged), corrections, ["binomial"], POSITION_COLUMNS)
    name_parts = (
        "substring_index(suggestion, ' ', 1)",
        "identification_qualifier",
        "nullif(substr(suggestion, length(substring_index(suggestion, ' ', 1)) + 2), '')",
    )
    suffix_expr = rf"regexp_replace(name_normalized, r'\A{GENUS}(?: (?:{QUALIFIER})\.?)? {EPITHET}', '')"
    corrected_expr = f"if(suggestion IS NULL, species_raw, concat_ws(' ', {', '.join(name_parts)}) || {suffix_expr})"
    rows = with_expressions(rows, species_raw=corrected_expr, typed_name="species_raw")
    return rows.select(*staged.columns, "typed_name", "suggestion")


def cluster_name_variants(counts: DataFrame) -> DataFrame:
    """Cluster names connected by single edits and pick the most frequent name in each cluster."""
    names = materialize(counts, "names")
    components = connected_components(one_edit_links(names.select("binomial")))
    members = names.join(components.toDF("binomial", "cluster"), "binomial", "left")
    members = materialize(
        members.withColumn("cluster", F.coalesce("cluster", "binomial")), "members"
    )
    clusters = members.groupBy("cluster").agg(
        F.expr("min_by(binomial, struct(-n_rows, binomial)) AS preferred"),
        F.expr("count(1) AS cluster_size"),
    )
    return lookup(members, clusters, ["cluster"], ["binomial"]).drop("cluster")


def resolve_synonyms(counts: DataFrame, register: DataFrame) -> DataFrame:
    """Resolve each name to its currently accepted name through the register's synonym chains.

    The ``resolution`` is 'accepted', 'synonym' or 'unlisted', or else 'dangling' or 'cycle' if the
    register itself is inconsistent. For homonyms, an accepted entry is preferred, then the oldest.
    """
    chains = resolve_chains(register.select("name_id", "accepted_id"))
    start_id = F.expr("min_by(name_id, struct(accepted_id IS NOT NULL, name_id)) AS id")
    resolved = register.groupBy("binomial").agg(start_id).join(chains, "id")
    accepted = register.filter("accepted_id IS NULL").selectExpr(
        "name_id AS target",
        "name_id AS accepted_name_id",
        "binomial AS accepted_binomial",
    )
    resolved = lookup(resolved, accepted, ["target"], ["id"])
    return counts.join(resolved, "binomial", "left").selectExpr(
        "binomial",
        "n_rows",
        """CASE WHEN ending = 'end' THEN if(n_steps = 0, 'accepted', 'synonym')
                ELSE coalesce(ending, 'unlisted') END AS resolution""",
        "accepted_name_id",
        "accepted_binomial",
        "int(if(ending = 'end', n_steps, NULL)) AS n_steps",
    )
