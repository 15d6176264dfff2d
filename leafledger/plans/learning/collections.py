"""Group specimen files by the genera they hold, with k-means.

A file's profile has the same weight on each of its genera and unit length. MLlib finds a good
grouping quickly, on profiles hashed to a fixed width. Lloyd's steps on the exact profiles then
finish it; there the means are a table with one row per genus, since genera are not bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leafledger.model.columns import POSITION
from leafledger.operators.joins import lookup
from leafledger.operators.names import parse_taxon_names
from leafledger.operators.ordered import number_rows
from leafledger.runtime import in_parallel, materialize, materialize_observed, spread

_HASHED_WIDTH = 1 << 13
_FILES_PER_PARTITION = 20_000
_MAX_UNSETTLED_SHARE = 0.01
_NO_DISTANCE = 1e-12
# Sums of decimals do not depend on the order of adding, so the result is repeatable.
_EXACT = "decimal(28, 16)"


@dataclass(frozen=True)
class _Grouping:
    files: DataFrame
    means: DataFrame
    sq_lengths: dict[int, float]
    cost: float


def cluster_collections(staged: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Give each file its ``cluster_no`` and its ``sq_distance`` from that cluster's mean."""
    named = parse_taxon_names(spread(staged, POSITION)).filter("genus IS NOT NULL")
    held = materialize(named.select("source_file", "genus").distinct(), "genera")
    slots = F.expr(
        f"sort_array(collect_set(pmod(hash(genus), {_HASHED_WIDTH}))) AS slots"
    )
    files = held.groupBy("source_file").agg(F.expr("count(1) AS n_genera"), slots)
    files, observed = materialize_observed(files, "files")
    n_files = observed["n_rows"]
    if not n_files:
        return files.selectExpr(
            "source_file", "n_genera", "1 AS cluster_no", "0D AS sq_distance"
        )

    # Lloyd's steps never raise the cost, so the result beats both of these starts.
    starts = in_parallel(
        staged.sparkSession,
        [
            lambda: _group(
                held, _hashed_kmeans(files, n_files, n_clusters), n_clusters
            ),
            lambda: _group(held, _dealt_in_turn(files, n_clusters), n_clusters),
        ],
    )
    grouping = min(starts, key=lambda start: start.cost)
    while True:
        measured, n_unsettled, farthest = _measure(held, grouping)
        unused = [n for n in range(1, n_clusters + 1) if n not in grouping.sq_lengths]
        if unused and farthest.sq_distance > _NO_DISTANCE:
            alone = F.when(measured["source_file"] == farthest.source_file, unused[0])
            cluster_no = alone.otherwise(measured["cluster_no"])
        elif n_unsettled > _MAX_UNSETTLED_SHARE * n_files:
            cluster_no = measured["nearest"]
        else:
            return measured.drop("nearest")
        grouping = _group(
            held, measured.withColumn("cluster_no", cluster_no), n_clusters
        )


def _hashed_kmeans(files: DataFrame, n_files: int, n_clusters: int) -> DataFrame:
    # The random start follows the layout of the rows, so the layout must follow the data alone.
    n_partitions = 4 + n_files // _FILES_PER_PARTITION
    files = files.repartition(n_partitions, "source_file").sortWithinPartitions(
        "source_file"
    )
    hashing = HashingTF(
        numFeatures=2 * _HASHED_WIDTH, binary=True, inputCol="slots", outputCol="held"
    )
    profiles = Normalizer(inputCol="held", outputCol="features").transform(
        hashing.transform(files)
    )
    # The block solver fails when there are fewer distinct profiles than clusters.
    clustered = (
        KMeans(k=n_clusters, seed=1, solver="row").fit(profiles).transform(profiles)
    )
    return clustered.withColumn("cluster_no", F.expr("prediction + 1"))


def _dealt_in_turn(files: DataFrame, n_clusters: int) -> DataFrame:
    numbered = number_rows(files.drop("slots"), ["source_file"])
    return numbered.withColumn(
        "cluster_no", F.expr(f"int((row_no - 1) % {n_clusters} + 1)")
    )


def _group(held: DataFrame, files: DataFrame, n_clusters: int) -> _Grouping:
    """Work out the mean profile of each cluster in use, and the sum of squared distances."""
    numbers = range(1, n_clusters + 1)
    files, sizes = materialize_observed(
        files.select("source_file", "n_genera", "cluster_no"),
        "clusters",
        *(F.expr(f"count_if(cluster_no = {n}) AS `{n}`") for n in numbers),
    )
    used = {n: sizes[str(n)] for n in numbers if sizes[str(n)]}
    weights = lookup(held, files, ["source_file"], ["genus"])
    weights = weights.withColumn(
        "weight", F.expr(f"CAST(1 / sqrt(n_genera) AS {_EXACT})")
    )
    means = weights.groupBy("genus").agg(
        *(
            F.expr(
                f"double(sum(if(cluster_no = {n}, weight, NULL))) / {size} AS mean_{n}"
            )
            for n, size in used.items()
        )
    )
    squares = (
        F.expr(f"sum(CAST(mean_{n} * mean_{n} AS {_EXACT})) AS `{n}`") for n in used
    )
    means, observed = materialize_observed(means, "means", *squares)
    sq_lengths = {n: float(observed[str(n)]) for n in used}
    cost = sum(size * (1 - sq_lengths[n]) for n, size in used.items())
    return _Grouping(files, means, sq_lengths, cost)


def _measure(held: DataFrame, grouping: _Grouping) -> tuple[DataFrame, int, Row]:
    """Find each file's distance and ``nearest`` cluster, how many would move, and the farthest."""
    used = grouping.sq_lengths
    exact = {f"mean_{n}": F.expr(f"CAST(mean_{n} AS {_EXACT})") for n in used}
    overlaps = lookup(
        held, grouping.means.withColumns(exact), ["genus"], ["source_file"]
    )
    overlaps = overlaps.groupBy("source_file").agg(
        *(F.expr(f"coalesce(double(sum(mean_{n})), 0) AS overlap_{n}") for n in used)
    )
    distances = ", ".join(
        f"{n}, greatest(0D, 1 + {sq_length!r}D - 2 * overlap_{n} / sqrt(n_genera))"
        for n, sq_length in used.items()
    )
    files = grouping.files.join(overlaps, "source_file").withColumn(
        "to", F.expr(f"map({distances})")
    )
    closest = (
        "array_min(transform(map_entries(to), entry -> struct(entry.value, entry.key)))"
    )
    files = files.withColumn("closest", F.expr(closest)).selectExpr(
        "source_file",
        "n_genera",
        "cluster_no",
        "to[cluster_no] AS sq_distance",
        f"if(closest.value < to[cluster_no] - {_NO_DISTANCE}, closest.key, cluster_no) AS nearest",
    )
    measured, observed = materialize_observed(
        files,
        "distances",
        F.expr("count_if(nearest <> cluster_no) AS n_unsettled"),
        F.expr("max(struct(sq_distance, source_file)) AS farthest"),
    )
    return measured, observed["n_unsettled"], observed["farthest"]
