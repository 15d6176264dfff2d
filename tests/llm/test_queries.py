"""End-to-end query tests covering SQL parity, empty tables and physical plans."""

import pickle
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from leafledger.llm import queries
from leafledger.statements import has_statement, build_statement
from tests.llm.corpus import collect_by_id, run_sql
from tests.support.tables import count_row_occurrences, read_records

ROW_WISE_QUERIES = [
    queries.benchmark_overlap,
    queries.token_counts,
    queries.token_round_trip,
    queries.toxicity_scores,
]
NATIVE_QUERIES = [queries.secret_spans, queries.mixture_shards]
QUERIES = [
    *ROW_WISE_QUERIES,
    *NATIVE_QUERIES,
    queries.page_texts,
    queries.archive_round_trip,
    queries.near_duplicate_groups,
    queries.exact_duplicate_groups,
]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("data", ["small_dir", "odd_corpus"])
@pytest.mark.parametrize(
    "query", [query for query in QUERIES if has_statement(query.__name__)]
)
def test_query_matches_sql_statement(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, build_statement(query.__name__))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert count_row_occurrences(actual) == count_row_occurrences(expected)


@pytest.mark.parametrize("data", ["empty_corpus", "odd_corpus"])
def test_queries_preserve_row_count(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with ThreadPoolExecutor(5) as pool:
        row_counts = list(
            pool.map(lambda query: len(query(spark, data_dir).collect()), QUERIES)
        )
    assert row_counts == [len(read_records(data_dir, "documents"))] * len(QUERIES)


def test_tasks_deserialize_without_package_installed(spark, small_dir, monkeypatch):
    def spy_dumps(serializer, command, original_dumps=CloudPickleSerializer.dumps):
        # Large tasks are pickled twice: once in full, then again as a broadcast handle.
        if not isinstance(command, Broadcast):
            pickled_tasks.append(original_dumps(serializer, command))
        return original_dumps(serializer, command)

    pickled_tasks = []
    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    extra_queries = [
        queries.manifest_proofs,
        queries.nearest_neighbours,
        queries.phrase_collocations,
    ]
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda query: query(spark, small_dir),
                {*QUERIES, *extra_queries} - {*NATIVE_QUERIES},
            )
        )
    assert len(pickled_tasks) > 20
    script = """import pickle, sys
sys.modules["leafledger"] = None
list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"""
    subprocess.run(
        [sys.executable, "-c", script], input=pickle.dumps(pickled_tasks), check=True
    )


def test_sizes_and_checksums_match_source_texts(spark, odd_corpus):
    texts = [
        (row["text"] or "").encode() for row in read_records(odd_corpus, "documents")
    ]
    tokenizer = Tokenizer.from_file(
        str(queries.find_tokenizer_file("byte_bpe_50k.json"))
    )
    encoded = [(text, tokenizer.encode(text.decode()).ids) for text in texts]
    counts_df = queries.token_counts(spark, odd_corpus)
    assert collect_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == [
        (len(text), len(ids), len(ids) > 1024) for text, ids in encoded
    ]
    assert collect_by_id(
        queries.token_round_trip(spark, odd_corpus), "ids_sha256", "decoded_sha256"
    ) == [
        (sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(text).hexdigest())
        for text, ids in encoded
    ]
    shards_df = queries.mixture_shards(spark, odd_corpus)
    assert collect_by_id(shards_df, "size", "text_crc32") == [
        (len(text) + 1, crc32(text)) for text in texts
    ]


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_query_uses_one_python_udf_and_no_shuffle(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    assert plan.count("ArrowEvalPython") == plan.count("run(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_query_plans_have_no_python_operators(
    spark, small_dir, monkeypatch, query
):
    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_executed_plan(writer._df))
        or original_parquet(writer, path),
    )
    plans.append(get_executed_plan(query(spark, small_dir)))
    assert len(plans) > 1
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
