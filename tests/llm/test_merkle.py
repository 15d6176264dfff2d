from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pytest

from leafledger.llm import merkle
from leafledger.llm.merkle import build_manifest, compute_root_from_proof
from leafledger.llm.queries import manifest_proofs
from tests.llm.corpus import EDGE_CASE_TEXTS, write_tables
from tests.support.tables import create_df, read_records, rows

LEAVES_SCHEMA = "source string, doc_id bigint, leaf string"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def nulls_first(row):
    return [
        (value is not None, value.encode() if isinstance(value, str) else value)
        for value in row
    ]


def reference_merkle_tree(level, arity):
    """Return the Merkle root of the given digests and an inclusion proof for each."""
    proofs, leaves_per_node = [[] for _ in level], 1
    while len(level) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // leaves_per_node
            first_sibling = node_idx - node_idx % arity
            proof.append(
                (
                    "".join(level[first_sibling:node_idx]),
                    "".join(level[node_idx + 1 : first_sibling + arity]),
                )
            )
        level = [
            digest(*level[start : start + arity])
            for start in range(0, len(level), arity)
        ]
        leaves_per_node *= arity
    return level[0], proofs


def build_reference_manifest(leaves, arity=3):
    """Append the subroot, root and proof to each (source, doc_id, leaf, ...) row."""
    groups = [
        list(group)
        for _, group in groupby(sorted(leaves, key=nulls_first), lambda row: row[0])
    ]
    subtrees = [
        reference_merkle_tree([row[2] or "" for row in group], arity)
        for group in groups
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (*row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs, strict=True
        )
        for row, proof in zip(group, proofs, strict=True)
    ]


def compute_reference_proofs(docs):
    def hash_leaf(doc):
        values = (doc[name] for name in FIELDS)
        return digest(
            *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
        )

    def maybe_tamper(doc):
        is_sampled = (
            doc["doc_id"] is not None and crc32(str(doc["doc_id"]).encode()) % 2 == 0
        )
        return (
            doc | {"text": doc["text"].replace("\n", "")}
            if is_sampled and doc["text"]
            else doc
        )

    leaves = [
        (doc["source"], doc["doc_id"], hash_leaf(doc), hash_leaf(maybe_tamper(doc)))
        for doc in docs
    ]
    for (
        _,
        doc_id,
        leaf,
        computed_hash,
        subroot,
        root,
        proof,
    ) in build_reference_manifest(leaves):
        for left_siblings, right_siblings in proof:
            computed_hash = digest(left_siblings, computed_hash, right_siblings)
        yield doc_id, leaf, subroot, root, digest(
            *map("".join, proof)
        ), computed_hash, computed_hash == root


@pytest.mark.parametrize(("arity", "tier_levels"), [(3, 2), (2, 3), (3, 8)])
def test_manifest_matches_reference_across_tree_shapes(
    spark, like_a_cluster, arity, tier_levels
):
    source_sizes = {None: 2, "": 1, "\uffff": 9, "😀": 10, "hot": 250}
    source_sizes |= {f"s{n}": n for n in (1, 3, 4, 8, 26, 27, 28, 64, 81, 82)}
    leaves = [
        (s, 7 * n - 20, digest(f"{s}{n}"))
        for s, size in source_sizes.items()
        for n in range(size)
    ]
    leaves += [
        leaves[-1],
        ("s3", None, digest("a")),
        ("s3", None, None),
        ("s4", 1, digest("b")),
    ]
    leaves_df = create_df(spark, LEAVES_SCHEMA, leaves[::-1]).repartition(5)
    manifest = build_manifest(leaves_df, arity=arity, tier_levels=tier_levels)
    manifest = manifest.withColumn(
        "folds", compute_root_from_proof(manifest["leaf"]) == manifest["root"]
    ).collect()
    expected = build_reference_manifest(leaves, arity)
    assert sorted(
        repr((*row[:5], list(map(tuple, row.proof)))) for row in manifest
    ) == sorted(map(repr, expected))
    assert all(row.folds for row in manifest if row.leaf)


def test_single_leaf_is_root_and_extra_columns_pass_through(spark):
    leaves_df = create_df(spark, LEAVES_SCHEMA, [("a", 1, "ab")]).selectExpr(
        "*", "1 root", "2 row", "3 `a.level`"
    )
    assert rows(build_manifest(leaves_df)) == [("a", 1, "ab", 2, 3, "ab", "ab", [])]
    assert rows(build_manifest(leaves_df.limit(0))) == []


def test_skewed_source_is_spread_across_partitions(spark, like_a_cluster):
    leaves_df = spark.range(3_000).selectExpr(
        "'hot' source", "id doc_id", "hex(id) leaf"
    )
    partition_ids_df = build_manifest(leaves_df, tier_levels=4).selectExpr(
        "spark_partition_id() AS task"
    )
    assert max(n for _, n in rows(partition_ids_df.groupBy("task").count())) < 1_600


def test_bottom_up_hashing_keeps_heap_size_bounded(monkeypatch):
    def spy_heappush(heap, item, original_heappush=merkle.heapq.heappush):
        heap_sizes.add(len(heap))
        original_heappush(heap, item)

    heap_sizes, shape = set(), merkle._TreeShape(3, 9)
    monkeypatch.setattr(merkle.heapq, "heappush", spy_heappush)
    leaf_messages = ((shape.parent((0, n, 0)), n, "leaf") for n in range(1, 5_000))
    *_, top_node = merkle._hash_nodes_bottom_up(leaf_messages, shape, 9)
    assert top_node[-1] == [reference_merkle_tree(["leaf"] * 4_999, 3)[0]]
    assert max(heap_sizes) < 3 * 9


def test_sample_document_proofs_verify_unless_tampered(spark, medium_dir):
    actual = rows(manifest_proofs(spark, medium_dir))
    assert actual == sorted(
        compute_reference_proofs(read_records(medium_dir, "documents"))
    )
    assert {row[-1] for row in actual} == {True, False}


def test_edge_case_document_proofs_match_reference(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(f"line\n{n}" for n in range(5)), "one"]
    ids = [None, -1, *range(len(texts) - 3), 2]
    nullable_values = [None if n % 2 else "é" for n in range(len(texts))]
    columns = dict(
        zip(FIELDS, (ids, nullable_values, nullable_values, ids, texts), strict=True)
    )
    data_dir = write_tables(
        tmp_path,
        documents=columns | {"leaf": nullable_values, "proof": nullable_values},
    )
    expected = compute_reference_proofs(read_records(data_dir, "documents"))
    assert rows(manifest_proofs(spark, data_dir)) == sorted(expected, key=nulls_first)
