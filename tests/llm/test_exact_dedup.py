import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from leafledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
)
from tests.support.tables import create_df, rows


def reference_dedup(texts):
    texts = [text or "" for text in texts]
    digests = [
        sha256(re.sub("[ \t-\r]", "", text).encode()).hexdigest() for text in texts
    ]
    groups = {}
    for doc_id, digest in enumerate(digests):
        groups.setdefault(digest, []).append((-len(texts[doc_id]), doc_id))
    keep_ids = {digest: min(group)[1] for digest, group in groups.items()}
    return [
        (keep_ids[d], len(groups[d]), keep_ids[d] == i, d)
        for i, d in enumerate(digests)
    ]


@pytest.mark.parametrize(("fan_in", "run_rows"), [(2, 200), (3, 100), (16, 10_000)])
def test_duplicate_groups_match_brute_force_for_any_merge_tree(
    spark, like_a_cluster, settings, fan_in, run_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(fan_in)
    texts = [
        "".join(rng.choices("abA \t\v\xa0é", k=rng.randrange(6))) for _ in range(1_500)
    ]
    texts += ["a third of all rows"] * 700 + [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + "\n",
        LONG_TEXT + ".",
    ]
    docs_df = make_documents(spark, texts, ["key", "kept", "n_chars", "row_no", "slot"])
    result_df = find_exact_duplicates(docs_df, fan_in=fan_in, run_rows=run_rows)
    assert collect_by_id(
        result_df, "keep_id", "group_size", "kept", "text_sha256"
    ) == reference_dedup(texts)


def test_deduplicates_identical_rows_and_prefers_non_null_ids_on_ties(spark):
    records = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (2, "d"),
        (2, "d "),
    ]
    docs_df = create_df(spark, DOCUMENTS, records).selectExpr(
        "*", "7 AS row", "8 AS text_hash"
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df) == [
        (None, "c", 7, 8),
        (1, "a", 7, 8),
        (1, "b", 7, 8),
        (2, "d ", 7, 8),
    ]


def test_colliding_digests_with_different_checksums_are_not_merged():
    def make_entry(doc_id, checksum_byte):
        fields = {"key": bytes(32) + checksum_byte * 12, "n_chars": 1, "doc_id": doc_id}
        return fields | {"text_hash": 0, "row_no": doc_id, "size": 2}

    merged = merge_runs(
        pa.array([make_entry(5, b"a"), make_entry(1, b"b"), make_entry(3, b"a")])
    ).to_pylist()
    assert [(entry["doc_id"], entry["size"]) for entry in merged] == [(3, 4), (1, 2)]
