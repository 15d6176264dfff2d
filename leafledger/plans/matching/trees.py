"""Link records of the same physical tree and detect near-duplicate specimen files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import (
    Tables,
    aggregate_sorted,
    union_by_name,
    union_with_tag,
    with_column_evaluated_once,
)
from leafledger.functions.text import empty_to_null, squeeze
from leafledger.model.columns import POSITION_COLUMNS
from leafledger.operators.graph import connected_components
from leafledger.operators.joins import lookup
from leafledger.operators.sets import find_similar_sets
from leafledger.operators.tags import extract_tags, resolve_registration_tags
from leafledger.plans.cleaning.binomials import with_binomial
from leafledger.runtime import materialize, repartition_small_input


def tag_conflicts(staged_dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the tags that are recorded under more than one species."""
    rows = union_by_name(
        df.select(*POSITION_COLUMNS, "species_raw", "registration_number")
        for df in staged_dfs
    )
    rows = resolve_registration_tags(with_binomial(rows))
    rows = with_column_evaluated_once(rows, "tag", rows["registration_number"]).filter(
        "tag IS NOT NULL"
    )
    unpivoted = rows.selectExpr(
        "tag", "stack(2, binomial, NULL, NULL, source_file) AS (name, file)"
    )
    tag_stats = aggregate_sorted(
        unpivoted.groupBy("tag", "name", "file").count(),
        ["tag"],
        F.expr("count(name) AS n_binomials"),
        F.expr("min(name) AS first_binomial"),
        F.expr("max(name) AS last_binomial"),
        F.expr("sum(if(file IS NULL, 0, count)) AS n_rows"),
        F.expr("count(file) AS n_files"),
    )
    return tag_stats.filter("n_binomials > 1").withColumnRenamed(
        "tag", "registration_number"
    )


def link_trees_by_tags(staged_tables: Tables) -> DataFrame:
    """Label each tagged row with its connected component's minimum tag, row count and tag count.

    Tags are the vertices and rows with two tags are the edges, so a tag that appears on many
    rows is still a single vertex.
    """
    tags_by_source = {
        source: df.select(*POSITION_COLUMNS, "registration_number")
        for source, df in staged_tables.items()
    }
    rows = extract_tags(
        repartition_small_input(
            union_with_tag(tags_by_source, "source"), POSITION_COLUMNS
        )
    )
    rows = rows.selectExpr(
        "source",
        *POSITION_COLUMNS,
        "coalesce(blue_tag, yellow_tag) AS tag",
        "yellow_tag",
    )
    rows = materialize(rows.filter("tag IS NOT NULL"), "tagged")

    components = connected_components(rows.select("tag", "yellow_tag")).toDF(
        "tag", "tree"
    )
    unpivoted = rows.selectExpr(
        "stack(2, tag, 1, yellow_tag, 0) AS (tag, n_rows)"
    ).dropna()
    tags = unpivoted.groupBy("tag").agg(F.expr("sum(n_rows) AS own_rows"))
    tags = tags.join(components, "tag", "left")
    tags = materialize(tags.withColumn("tree", F.coalesce("tree", "tag")), "tags")
    tree_stats = tags.groupBy("tree").agg(
        F.expr("min(tag) AS tree_tag"),
        F.expr("sum(own_rows) AS n_rows"),
        F.expr("count(1) AS n_tags"),
    )
    linked = lookup(
        rows, lookup(tags, tree_stats, ["tree"], ["tag"]), ["tag"], POSITION_COLUMNS
    )
    return linked.select("source", *POSITION_COLUMNS, "tree_tag", "n_rows", "n_tags")


def near_duplicate_files(staged_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of specimen files with nearly identical sets of (species name, tag) values."""
    name, tag = (
        empty_to_null(squeeze(column))
        for column in ("species_raw", "registration_number")
    )
    trees = with_column_evaluated_once(
        repartition_small_input(staged_df, POSITION_COLUMNS),
        "tree",
        F.concat(name, F.lit("\t"), tag),
    )
    pairs = find_similar_sets(trees.select("source_file", "tree").dropna(), threshold)
    return pairs.withColumnsRenamed({"a": "file_a", "b": "file_b"})
