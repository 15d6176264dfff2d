from collections import Counter

import pytest
from pyspark.sql import functions as F

from leafledger.llm.sharding import interleave_shards
from tests.support.tables import create_df, rows


@pytest.fixture
def corpus(spark):
    source_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(int(log2(id))) END"
    )
    return spark.range(5_003).selectExpr("id AS doc_id", f"{source_expr} AS source")


def test_rows_are_ordered_by_fractional_rank(corpus, like_a_cluster):
    hashed_rows = rows(
        corpus.select(F.xxhash64(F.lit(5), "doc_id"), "doc_id", "source")
    )
    source_sizes = Counter(source for *_, source in hashed_rows)
    source_ranks = Counter()
    sort_keys = []
    for row_hash, doc_id, source in hashed_rows:
        sort_keys.append(
            ((source_ranks[source] + 0.5) / source_sizes[source], row_hash, doc_id)
        )
        source_ranks[source] += 1
    actual = rows(
        interleave_shards(corpus.repartition(5), 16, seed=5), "shard", "slot", "doc_id"
    )
    assert [doc_id for *_, doc_id in actual] == [
        doc_id for *_, doc_id in sorted(sort_keys)
    ]


def test_shards_are_balanced_contiguous_and_stratified_by_source(corpus):
    actual = rows(interleave_shards(corpus, 16), "shard", "slot", "source")
    shard_sizes = Counter(shard for shard, *_ in actual)
    assert set(shard_sizes.values()) == {312, 313}
    assert [row[:2] for row in actual] == [
        (n, slot) for n in range(16) for slot in range(shard_sizes[n])
    ]
    shard_source_counts = Counter((shard, source) for shard, _, source in actual)
    for source, n_rows in Counter(source for *_, source in actual).items():
        assert all(
            abs(shard_source_counts[shard, source] - n_rows / 16) < 3
            for shard in range(16)
        )


def test_duplicate_and_null_rows_get_distinct_slots(spark):
    records = [(None, None, "x", "y", "z")] * 4 + [(1, "a", "x", "y", "z")] * 3
    docs = create_df(
        spark,
        "doc_id int, source string, rank string, row string, shard string",
        records,
    )
    result_df = interleave_shards(docs, 3)
    assert result_df.columns == [*docs.columns, "slot"]
    assert rows(result_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
        (2, 0),
        (2, 1),
    ]
    assert rows(result_df.drop("shard", "slot")) == rows(docs.drop("shard"))
    assert rows(interleave_shards(docs, 16), "slot") == [(0,)] * 7
