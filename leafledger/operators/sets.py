"""Set similarity and item co-occurrence. Sets are stored as rows, so they can be any size."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.operators.compare import table_fingerprint
from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys, tiled_join
from leafledger.operators.ordered import number_rows
from leafledger.runtime import deal, materialize

# With 16 bands of 5 hashes, 99.8% of pairs at similarity 0.8 share a bucket, versus 0.5% at 0.2.
_BANDS = 16
_HASHES_PER_BAND = 5
_MIN_THRESHOLD = 0.8
_CHUNK_ITEMS = 1_000


def find_similar_sets(members: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs of sets with Jaccard similarity of at least ``threshold`` (minimum 0.8).

    ``members`` has two columns, set name and item; duplicate rows are allowed. The result has
    ``a`` < ``b`` with the exact ``n_shared`` and ``similarity``. Candidates come from MinHash LSH,
    so identical sets are always found and similar ones with high probability. Identical sets are
    deduplicated to one representative for comparison and expanded again in the result.
    """
    if threshold < _MIN_THRESHOLD:
        raise ValueError(
            f"The bands would miss pairs below a similarity of {_MIN_THRESHOLD}."
        )
    members = members.toDF("name", "item")
    buckets = materialize(_find_shared_buckets(members), "buckets")
    candidate_sets = buckets.selectExpr("name", "true AS _suspect").distinct()
    members = (
        lookup(members, candidate_sets, ["name"], ["item"])
        .filter("_suspect")
        .drop("_suspect")
    )
    members = materialize(members.distinct(), "members")

    digests = table_fingerprint(members, group=["name"])
    representatives = digests.groupBy("digest").agg(F.expr("min(name) AS stand_in"))
    sets = materialize(
        lookup(digests, representatives, ["digest"], ["name"]).drop("digest"), "sets"
    )
    distinct_sets = sets.filter("name = stand_in").select("name", "n_rows")

    candidates = _find_candidate_pairs(buckets.join(distinct_sets, "name"), threshold)
    overlaps = _count_shared_items(candidates, members, distinct_sets, threshold)
    scored = overlaps.selectExpr(
        "a", "b", "n_shared", "n_shared / (n_a + n_b - n_shared) AS similarity"
    )
    self_pairs = distinct_sets.selectExpr("name", "name", "n_rows", "1D")
    pairs = materialize(
        scored.filter(f"similarity >= {threshold}").union(self_pairs), "pairs"
    )
    return _expand_representatives(pairs, sets)


def _find_candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Pair similarly sized sets that share a bucket, emitting each pair only for its first one."""
    sides = (
        buckets.selectExpr(
            "bucket", f"name AS {s}", f"n_rows AS n_{s}", f"earlier AS earlier_{s}"
        )
        for s in "ab"
    )
    pair_filter = f"a < b AND least(n_a, n_b) / greatest(n_a, n_b) >= {threshold}"
    pairs = (
        tiled_join(*sides, ["bucket"])
        .filter(pair_filter)
        .filter("NOT arrays_overlap(earlier_a, earlier_b)")
    )
    return materialize(pairs.select("a", "b", "n_a", "n_b"), "candidates")


def _count_shared_items(
    pairs: DataFrame, members: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """Add ``n_shared`` to pairs of sets, intersecting them in chunks of bounded size.

    Both sets of a pair are hash-partitioned into the number of chunks that the larger one needs.
    That number is a power of two, so each set needs at most two different partitionings.
    """

    def n_chunks_sql(size: str) -> str:
        return f"bigint(pow(2, greatest(0, ceil(log2({size} / {_CHUNK_ITEMS})))))"

    chunk_counts = f"array_distinct(array({n_chunks_sql('n_rows')}, {n_chunks_sql(f'(n_rows / {threshold} + 1)')}))"
    items = lookup(members, sizes, ["name"], ["item"]).dropna(subset="n_rows")
    chunks = (
        items.withColumn("n_chunks", F.expr(f"explode({chunk_counts})"))
        .groupBy("name", "n_chunks", F.expr("pmod(hash(item), n_chunks) AS chunk"))
        .agg(F.expr("collect_list(xxhash64(item)) AS codes"))
    )
    chunks = materialize(chunks, "chunks")
    pairs = pairs.withColumn("n_chunks", F.expr(n_chunks_sql("greatest(n_a, n_b)")))
    pairs = pairs.withColumn("chunk", F.expr("explode(sequence(0, n_chunks - 1))"))
    chunk_key = ["n_chunks", "chunk"]
    lookups = [
        Lookup(chunks.toDF(side, *chunk_key, f"codes_{side}"), [side, *chunk_key])
        for side in "ab"
    ]
    n_shared = F.expr("sum(size(array_intersect(codes_a, codes_b))) AS n_shared")
    joined = resolve_foreign_keys(
        deal(pairs, ["a", "b", "chunk"], fan_out=64), lookups, ["a", "b"]
    )
    return joined.groupBy("a", "b", "n_a", "n_b").agg(n_shared)


def _find_shared_buckets(members: DataFrame) -> DataFrame:
    """List each MinHash ``bucket`` a set shares with others, with its ``earlier`` band buckets."""
    minhashes = [
        f"min(xxhash64(code, {seed}))" for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = [
        f"xxhash64({', '.join(band)})" for band in batched(minhashes, _HASHES_PER_BAND)
    ]
    buckets = (
        members.selectExpr("name", "xxhash64(item) AS code")
        .groupBy("name")
        .agg(F.expr(f"array({', '.join(bands)}) AS buckets"))
        .selectExpr("name", "buckets", "posexplode(buckets) AS (band, bucket)")
        .selectExpr("name", "bucket", "slice(buckets, 1, band) AS earlier")
    )
    buckets = materialize(buckets, "bands")
    shared = (
        buckets.groupBy("bucket")
        .agg(F.expr("count(1) > 1 AS _shared"))
        .filter("_shared")
    )
    return (
        lookup(buckets, shared, ["bucket"], ["name"]).filter("_shared").drop("_shared")
    )


def _expand_representatives(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ab":
        name_mapping = sets.selectExpr(f"stand_in AS {side}", f"name AS name_{side}")
        pairs = tiled_join(name_mapping, materialize(pairs, "pairs"), [side])
    return pairs.filter("a <> b OR name_a < name_b").selectExpr(
        "least(name_a, name_b) AS a",
        "greatest(name_a, name_b) AS b",
        "n_shared",
        "similarity",
    )


def find_cooccurring_pairs(members: DataFrame) -> DataFrame:
    """Find item pairs that share two or more groups: ``a`` < ``b``, ``n_both``, ``n_a``, ``n_b``.

    ``members`` has two columns, group and item, with no duplicate rows. Any such pair also shares
    a group that is not the largest of either item. Each item's largest group is therefore excluded
    from the self-join, and the one co-occurrence this can miss is added back with a lookup. Counts
    stay exact, and a very large group that is the largest for all its items is never self-joined.
    """
    members = members.toDF("group", "item")
    sizes = members.groupBy("group").agg(F.expr("count(1) AS size"))
    ranks = number_rows(
        materialize(sizes, "sizes"), ["size", "group"], "rank", keep=True
    )
    ranked = lookup(members, ranks, ["group"], ["item"]).selectExpr(
        "rank AS group", "item"
    )
    ranked = materialize(ranked, "members")
    items = ranked.groupBy("item").agg(
        F.expr("max(group) AS largest"), F.expr("count(1) AS n")
    )
    items = materialize(items.filter("n > 1"), "items")

    pruned = lookup(ranked, items, ["item"], ["group"]).filter("group < largest")
    pruned = materialize(pruned.select("group", "item"), "active")
    candidates = tiled_join(
        pruned.toDF("group", "a"), pruned.toDF("group", "b"), ["group"]
    )
    candidates = candidates.filter("a < b").groupBy("a", "b").count()

    lookups = [Lookup(items.toDF(s, f"largest_{s}", f"n_{s}"), [s]) for s in "ab"]
    # Only the smaller of the two largest groups can contain both items.
    pairs = resolve_foreign_keys(candidates, lookups, ["a", "b"]).selectExpr(
        "*",
        "least(largest_a, largest_b) AS group",
        "if(largest_a < largest_b, b, a) AS item",
    )
    pairs = lookup(
        pairs, ranked.withColumn("extra", F.lit(1)), ["group", "item"], ["a", "b"]
    )
    pair_counts = pairs.selectExpr(
        "a", "b", "count + coalesce(extra, 0) AS n_both", "n_a", "n_b"
    )
    return pair_counts.filter("n_both > 1")
