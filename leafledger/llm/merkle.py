"""Build a Merkle manifest of a table, with an inclusion proof for every row.

The trees are computed by time-forward processing (Chiang et al., 1995). Every node has a label, and
children sort before their parents. Instead of doing lookups, a node receives its inputs as messages
keyed by its label, which are held in a priority queue until the sweep reaches it. A bottom-up sweep
sends child digests to parents, and a top-down sweep sends proof suffixes to children.

The priority queue is external. Tree levels are grouped into tiers: messages between tiers go
through Spark's sort, which can spill to disk, and only messages within a subtree are held in a
task's in-memory heap. Labels are in post-order, so the heap holds only a few messages per level
regardless of tree size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from leafledger.frames import ColumnOrName, as_column, union_by_name
from leafledger.operators.ordered import RunningAggregate, prefix_scan
from leafledger.runtime import materialize, materialize_with_metrics, choose_task_count

# A node label consists of the tree id, the exclusive end of the node's leaf range, and the level.
_LABEL_FIELDS = dict.fromkeys(["tree", "stop", "level"], pa.int64())
# A node with a null digest is a root parent: a sentinel whose only child is the root of its tree.
_NODE_SCHEMA = pa.schema(
    _LABEL_FIELDS | {"digest": pa.string(), "children": pa.list_(pa.string())}
)
_PROOF_SUFFIX_SCHEMA = pa.schema(
    {
        "roots": pa.list_(pa.string()),
        "proof": pa.list_(pa.struct({"before": pa.string(), "after": pa.string()})),
    }
)
_BATCH_NODES = 4_096

NodeLabel = tuple[int, int, int]


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Return the SHA-256 digest of the fields as lowercase hex.

    Each field is encoded as ``<byte length>:<text>``, or as ``-`` if it is null.
    """

    def encode_field(field: ColumnOrName) -> Column:
        value = as_column(field).cast("string")
        size = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(
    leaf: ColumnOrName, proof: ColumnOrName = "proof"
) -> Column:
    """Recompute the root from a leaf and its proof. A modified leaf produces a different root."""
    return F.aggregate(
        as_column(proof),
        as_column(leaf),
        lambda digest, step: F.sha2(
            F.concat(step["before"], digest, step["after"]), 256
        ),
    )


def build_manifest(
    leaves: DataFrame,
    *,
    leaf_column: str = "leaf",
    group_column: str = "source",
    order_column: str = "doc_id",
    arity: int = 3,
    tier_levels: int = 8,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` columns to rows whose leaf is a hex digest.

    Within each group, leaves are sorted by ``order_column``. Each run of ``arity`` nodes, including
    a shorter final run, is hashed into a parent until only one node remains: the group's subroot.
    The subroots, sorted by group, are combined the same way to produce the root. A proof has one
    step per level, starting at the leaf, holding the concatenated sibling digests ``before`` and
    ``after`` the path.

    Trees are split across tasks into subtrees of at most ``tier_levels`` levels, which does not
    affect the result. Null groups and null positions sort first, ties are broken by ascending leaf
    digest, and duplicate rows count as separate leaves. A null leaf is treated as an empty string.
    Empty input returns no rows. All other columns pass through two shuffles, so drop large text
    columns first. Existing columns with the same names as the output columns are replaced.
    """
    if arity < 2 or tier_levels < 1:
        raise ValueError(
            "A node needs two children or more, and a tier a level or more."
        )
    shape = _TreeShape(arity, tier_levels)
    df = leaves.select(
        as_column(group_column).alias("group"),
        as_column(order_column).alias("position"),
        F.coalesce(as_column(leaf_column), F.lit("")).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
        F.struct("*").alias("row"),
    )
    counters = {
        "n": RunningAggregate("sum", F.lit(1)),
        "stop": RunningAggregate("sum", F.lit(1), per_group=True),
    }
    sort_keys = ["position", "digest", "copy"]
    df = prefix_scan(
        materialize(df, "leaves"), sort_keys, counters, group=["group"], keep=True
    ).rows
    # A tree's id is the number of leaves preceding it, so tree ids follow the group order.
    df = df.selectExpr("n - stop AS tree", "stop", "0L AS level", "digest", "row")
    tiers = _build_tiers(df, shape)

    subroots = _select_root_parents(tiers).selectExpr(
        "children[0] AS digest", "struct(tree, stop, level) row"
    )
    subroots = prefix_scan(subroots, ["row"], {"stop": counters["n"]}, keep=True).rows
    top_tiers = _build_tiers(
        subroots.selectExpr("0L AS tree", "stop", "0L AS level", "digest", "row"), shape
    )
    subroot_proofs = materialize(
        _propagate_proofs(top_tiers, [], shape).select(
            "row.*", *_PROOF_SUFFIX_SCHEMA.names
        ),
        "subroots",
    )

    proofs = _propagate_proofs(tiers, [subroot_proofs], shape)
    result_cols = {
        "subroot": proofs["roots"][0],
        "root": proofs["roots"][1],
        "proof": proofs["proof"],
    }
    passthrough_cols = (
        proofs["row"][name].alias(name)
        for name in leaves.columns
        if name not in result_cols
    )
    return proofs.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )


class _TreeShape(NamedTuple):
    arity: int
    tier_levels: int

    def parent(self, label: NodeLabel) -> NodeLabel:
        tree, stop, level = label
        span = self.arity ** (level + 1)
        return tree, -(-stop // span) * span, level + 1

    def child(self, label: NodeLabel, child_idx: int) -> NodeLabel:
        tree, stop, level = label
        return (
            tree,
            stop - (self.arity - 1 - child_idx) * self.arity ** (level - 1),
            level - 1,
        )


def _partition_by_subtree(df: DataFrame, n_leaves: int) -> DataFrame:
    """Co-locate each subtree of ``n_leaves`` leaves, assigning subtrees to partitions round-robin."""
    n_tasks = choose_task_count(df)
    partition_expr = f"pmod(hash(tree) + (stop - 1) div {n_leaves}, {n_tasks})"
    return df.repartitionById(n_tasks, F.expr(partition_expr).cast("int"))


class _Tier(NamedTuple):
    """The ``nodes`` of consecutive levels up to ``top_level``, and their ``inputs`` one level below."""

    top_level: int
    inputs: DataFrame
    nodes: DataFrame


def _build_tiers(inputs: DataFrame, shape: _TreeShape) -> list[_Tier]:
    """Hash a forest bottom-up, one tier at a time, until every tree has a root parent."""
    tiers = []
    for top_level in count(shape.tier_levels, shape.tier_levels):
        partitioned_df = _partition_by_subtree(
            inputs.drop("row"), shape.arity**top_level
        )
        sweep = partial(_sweep_up, shape=shape, top_level=top_level)
        needs_next_tier = F.expr(f"level = {top_level} AND digest IS NOT NULL")
        nodes, metrics = materialize_with_metrics(
            partitioned_df.sortWithinPartitions(*_LABEL_FIELDS).mapInArrow(
                sweep, from_arrow_schema(_NODE_SCHEMA)
            ),
            "nodes",
            F.bool_or(needs_next_tier).alias("is_unfinished"),
        )
        tiers.append(_Tier(top_level, inputs, nodes))
        if not metrics["is_unfinished"]:
            return tiers
        inputs = nodes.where(needs_next_tier).select(
            *_LABEL_FIELDS, "digest", F.struct(*_LABEL_FIELDS).alias("row")
        )


def _select_root_parents(tiers: list[_Tier]) -> DataFrame:
    return union_by_name(tier.nodes for tier in tiers).where("digest IS NULL")


def _propagate_proofs(
    tiers: list[_Tier], root_messages: list[DataFrame], shape: _TreeShape
) -> DataFrame:
    """Propagate proofs top-down and return each leaf's ``row`` with its proof suffix.

    ``root_messages`` holds any initial proof suffixes, keyed by root parent label.
    """
    parent_messages = []
    for top_level, inputs, nodes in reversed(tiers):
        in_tier = F.col("level").between(top_level - shape.tier_levels + 1, top_level)
        messages = [
            message_df.where(in_tier)
            for message_df in (*root_messages, *parent_messages)
        ]
        df = union_by_name([nodes, inputs.drop("digest"), *messages])
        # Messages have null children, so each one sorts immediately before its target node.
        sort_keys = *map(F.desc, _LABEL_FIELDS), F.isnotnull("children")
        partitioned_df = _partition_by_subtree(df, shape.arity**top_level)
        proofs = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
            partial(_sweep_down, shape=shape),
            StructType([df.schema["row"], *from_arrow_schema(_PROOF_SUFFIX_SCHEMA)]),
        )
        parent_messages = [proofs.select("row.*", *_PROOF_SUFFIX_SCHEMA.names)]
    return proofs


def _iter_records(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """Iterate over the named columns as row tuples, filling missing columns with nulls."""
    nulls = pa.nulls(len(batch))
    columns = (batch[name] if name in batch.schema.names else nulls for name in names)
    return zip(*(column.to_pylist() for column in columns), strict=True)


def _sweep_up(
    batches: Iterable[pa.RecordBatch], shape: _TreeShape, top_level: int
) -> Iterator[pa.RecordBatch]:
    inputs = (
        record
        for batch in batches
        for record in _iter_records(batch, *_LABEL_FIELDS, "digest")
    )
    messages = ((shape.parent(label), label[1], digest) for *label, digest in inputs)
    for nodes in batched(
        _hash_nodes_bottom_up(messages, shape, top_level), _BATCH_NODES
    ):
        yield pa.record_batch(
            list(map(list, zip(*nodes, strict=True))), schema=_NODE_SCHEMA
        )


def _hash_nodes_bottom_up(
    messages: Iterator[tuple], shape: _TreeShape, top_level: int
) -> Iterator[tuple]:
    """Hash nodes in label order from sorted (parent label, child stop, digest) messages."""
    # The heap always holds the next input message, flagged so that popping it reads another one.
    queue = []

    def enqueue_next_message() -> None:
        if message := next(messages, None):
            heapq.heappush(queue, (*message, True))

    enqueue_next_message()
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            _, _, digest, is_input = heapq.heappop(queue)
            children.append(digest)
            if is_input:
                enqueue_next_message()
        _, stop, level = label
        is_root_parent = len(children) == 1 and stop == shape.arity**level
        digest = (
            None if is_root_parent else sha256("".join(children).encode()).hexdigest()
        )
        if digest and level < top_level:
            heapq.heappush(queue, (shape.parent(label), stop, digest, False))
        yield *label, digest, children


def _sweep_down(
    batches: Iterable[pa.RecordBatch], shape: _TreeShape
) -> Iterator[pa.RecordBatch]:
    """Scan messages, nodes and inputs in descending label order, emitting each input's proof suffix."""
    queue = []

    def send(label: NodeLabel, roots: tuple, proof: tuple) -> None:
        heapq.heappush(queue, ((-label[0], -label[1], -label[2]), label, roots, proof))

    def receive(label: NodeLabel) -> tuple[tuple, tuple]:
        return heapq.heappop(queue)[2:] if queue and queue[0][1] == label else ((), ())

    for batch in batches:
        suffixes = []
        payloads = _iter_records(
            batch, "digest", "children", *_PROOF_SUFFIX_SCHEMA.names
        )
        for label, (digest, children, roots, proof) in zip(
            _iter_records(batch, *_LABEL_FIELDS), payloads
        ):
            if roots is not None:
                send(
                    label,
                    tuple(roots),
                    tuple((step["before"], step["after"]) for step in proof),
                )
                continue
            roots, proof = receive(label)
            if children is None:
                suffixes.append((roots, proof))
            elif digest is None:
                send(shape.child(label, 0), (children[0], *roots), proof)
            else:
                for child_idx in range(len(children)):
                    step = "".join(children[:child_idx]), "".join(
                        children[child_idx + 1 :]
                    )
                    send(shape.child(label, child_idx), roots, (step, *proof))
        suffix_columns = pa.array(suffixes, pa.struct(_PROOF_SUFFIX_SCHEMA)).flatten()
        yield pa.record_batch(
            [batch["row"].drop_null(), *suffix_columns],
            ["row", *_PROOF_SUFFIX_SCHEMA.names],
        )
