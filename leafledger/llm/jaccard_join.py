"""An exact Jaccard self-join on word shingles, by prefix filtering (Xiao et al., 2008).

With all sets in one rare-first order, two similar sets share a shingle in their short prefixes, and
the smaller set has it in a still shorter indexing prefix. Prefixes are joined to indexing prefixes
on that shingle, so texts that merely share a template never meet. Length, positional and suffix
filters discard most meetings inside the join, and each remaining pair is verified once on its whole
sets. Documents with equal sets form one class beforehand, so copies are never paired.

Words are runs of anything but ASCII white space, with A to Z lower-cased. A text with fewer words
than a shingle is one shingle. Null and wordless texts have the empty set and link with nothing,
not even each other. Long texts are used whole, and a similarity exactly at the threshold links.
Repeated rows each get a result, an empty table gives none, and no other column is read. A null id
names a class or component only if no member has another. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column, with_column_evaluated_once
from leafledger.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    struct_array,
)
from leafledger.llm.columns import (
    filter_kept_rows,
    text_hash,
    to_utf8_bytes,
    with_arrow_columns,
)
from leafledger.llm.shingles import prefix_length, build_shingle_sets
from leafledger.operators.graph import connected_components
from leafledger.operators.joins import Lookup, lookup, resolve_foreign_keys, tiled_join
from leafledger.runtime import materialize, materialize_with_metrics

# A suffix is summed up in this many 64-bit words: a bit for each part of the hash space.
_PARITY_WORDS = 4


class JaccardJoinResult(NamedTuple):
    """``members``: ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with an equal set.

    ``links``: ``class_id``, a larger ``other_class_id``, ``n_common`` and ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> JaccardJoinResult:
    """List every link between two classes of documents.

    Where thousands of different texts are all alike, so many links are the answer itself. If
    groups are all that you need, `jaccard_components` does without most of them.
    """
    search = _JoinTables(docs, n_words, threshold, id_column, text_column)
    pairs = search.meetings(search.postings, search.postings.toDF("shingle", "y"))
    links = search.verify(materialize(search.candidates(pairs), "pairs"))
    names = search.classes.select("set_id", "class_id")
    ends = [Lookup(names.toDF(end, f"{end}_id"), [end]) for end in "ab"]
    links = resolve_foreign_keys(
        materialize(links, "links"), ends, ["a", "b"]
    ).selectExpr(
        "least(a_id, b_id) AS class_id",
        "greatest(a_id, b_id) AS other_class_id",
        "n_common",
        "n_common / n_all AS similarity",
    )
    members = lookup(search.rows, names, ["set_id"], ["row_no"]).selectExpr(
        "doc_id", "n_shingles", "coalesce(class_id, doc_id) AS class_id"
    )
    return JaccardJoinResult(members, links)


def jaccard_components(
    docs: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Give each row ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

    A component is named by the smallest id that links reach, and exactly one of its rows with that
    id is ``kept``. The sets that share a prefix shingle are first compared with one hub only,
    which joins a crowd of near copies in linear work. Then all pairs that are still in different
    components are compared, so no link that matters is missed.
    """
    search = _JoinTables(docs, n_words, threshold, id_column, text_column)
    starred = materialize(_pair_with_hubs(search), "postings")
    tried = materialize(search.candidates(starred), "pairs")
    links = materialize(search.verify(tried).select("a", "b"), "links")
    components = _compute_components(links)

    untried = search.candidates(_pair_across_components(search, starred, components))
    untried, seen = materialize_with_metrics(
        untried.join(tried, ["a", "b"], "anti"), "pairs"
    )
    if seen["n_rows"]:
        components = _compute_components(
            links.union(search.verify(untried).select("a", "b"))
        )

    classes = search.classes.join(components, "set_id", "left").selectExpr(
        "set_id", "coalesce(component, set_id) AS component", "first_row"
    )
    classes = materialize(classes, "classes")
    firsts = classes.groupBy("component").agg(F.min("first_row").alias("leader"))
    leaders = lookup(classes, firsts, ["component"], ["set_id"]).select(
        "set_id", "leader"
    )
    return lookup(search.rows, leaders, ["set_id"], ["row_no"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(leader IS NULL, doc_id, leader.doc_id) AS component_id",
        "coalesce(leader.row_no = row_no, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep one row of each group of `jaccard_components`, with its columns as they were."""
    verdicts = jaccard_components(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_kept_rows(docs, verdicts, id_column, text_column)


def _compute_components(links: DataFrame) -> DataFrame:
    return materialize(
        connected_components(links).toDF("set_id", "component"), "components"
    )


def _pair_with_hubs(search: _JoinTables) -> DataFrame:
    """Give the entries of each shared, indexed shingle its hub ``y``, with fewest rarer ones."""
    can_link = (F.count("*") > 1) & F.bool_or(search.is_indexed("x"))
    hubs = search.postings.groupBy("shingle").agg(
        F.when(can_link, F.min("x")).alias("y")
    )
    return lookup(search.postings, hubs.dropna(subset="y"), ["shingle"], ["x"]).dropna(
        subset="y"
    )


def _pair_across_components(
    search: _JoinTables, starred: DataFrame, components: DataFrame
) -> DataFrame:
    """Put side by side the entries of a shingle that are in different components.

    Most hubs are in one component with all their sets, which settles their shingles. Under the
    other shingles, the entries of the largest component never meet each other.
    """
    spokes = starred.selectExpr("x.set_id AS member", "y.set_id AS hub", "shingle", "x")
    ends = ["member", "hub"]
    labels = [
        Lookup(components.toDF(end, f"of_{end}"), [end], stored=True) for end in ends
    ]
    pairs = resolve_foreign_keys(
        materialize(spokes.select(ends).distinct(), "pairs"), labels, ends
    )
    apart = pairs.filter("coalesce(of_member, member) <> coalesce(of_hub, hub)")
    unsettled = apart.selectExpr("hub", "true AS is_unsettled").distinct()

    entries = lookup(spokes, unsettled, ["hub"], ["shingle", "member"]).filter(
        "is_unsettled"
    )
    entries = entries.join(labels[0].table, "member", "left")
    entries = entries.selectExpr(
        "shingle", "x", "coalesce(of_member, member) AS component"
    )
    entries = materialize(entries, "postings")
    sizes = entries.groupBy("shingle", "component").count().groupBy("shingle")
    largest = sizes.agg(F.expr("max(struct(count, component)).component AS largest"))
    outsiders = lookup(entries, largest, ["shingle"], ["x"]).filter(
        "component <> largest"
    )
    outsiders = outsiders.selectExpr("shingle", "x AS y", "component AS other")
    met = search.meetings(entries, materialize(outsiders, "postings"))
    return met.filter("component <> other")


class _JoinTables:
    """The written tables that a join works on.

    ``rows`` has the ``set_id`` of every document that may have a link, and ``classes`` one row per
    such set. ``sets`` spells out those that may link with a different set, and ``postings`` has
    an entry ``x`` for each shingle of their prefixes that another document has.
    """

    def __init__(
        self,
        docs: DataFrame,
        n_words: int,
        threshold: float,
        id_column: str,
        text_column: str,
    ):
        if n_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and a threshold lies in (0, 1]."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = docs.select(
            as_column(id_column).alias("doc_id"),
            text_hash(text_column).alias("text_hash"),
            to_utf8_bytes(text_column).alias("text"),
        )
        rows = build_shingle_sets(texts, n_words, self._threshold)
        rows = materialize(
            rows.withColumn("row_no", F.monotonically_increasing_id()), "shingles"
        )
        self.rows = rows.drop("shared", "prefix_count")

        classes = rows.dropna(subset="set_id").groupBy("set_id")
        classes = classes.agg(
            F.expr(
                "min(struct(doc_id IS NULL AS no_id, doc_id, text_hash, row_no)) AS first_row"
            ),
            F.expr("min(doc_id) AS class_id"),
            F.expr("max_by(row_no, prefix_count) AS row_no"),
            F.expr("max(prefix_count) > count(1) AS meets_others"),
        )
        self.classes = materialize(classes, "classes")
        wanted = materialize(
            self.classes.filter("meets_others").select("row_no"), "wanted"
        )
        sets = rows.dropna(subset="prefix_count").join(wanted, "row_no", "semi")
        self.sets = materialize(sets.select("set_id", "n_shingles", "shared"), "sets")
        self.postings = materialize(self._post(), "postings")

    def _post(self) -> DataFrame:
        parities = [f"parity_{word}" for word in range(_PARITY_WORDS)]
        fields = ", ".join(
            f"{name}: bigint" for name in ["shingle", "place", *parities]
        )
        prefixes = with_arrow_columns(
            self.sets,
            F.array_prepend("shared", F.col("n_shingles")),
            partial(_build_prefixes, threshold=self._threshold),
            f"prefix array<struct<{fields}>>",
        )
        # A plain `inline` gets a filter for empty lists, which would run the task a second time.
        entries = prefixes.selectExpr(
            "set_id", "n_shingles AS size", "inline_outer(prefix)"
        )
        return entries.select(
            "shingle", F.struct("place", "size", "set_id", *parities).alias("x")
        )

    def is_indexed(self, entry: str) -> Column:
        """Tell whether an entry is early enough to link its set with one that is no smaller."""
        above, below = self._threshold.as_integer_ratio()
        return F.expr(
            f"{entry}.place * {below + above} <= {entry}.size * {below - above}"
        )

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join entries ``x`` and ``y`` on their shingle, but never two that are not indexed."""
        sides = F.when(self.is_indexed("y"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        left = left.withColumn("x_is_indexed", self.is_indexed("x"))
        right = right.withColumn("x_is_indexed", F.explode(sides))
        return tiled_join(left, right, ["shingle", "x_is_indexed"])

    def candidates(self, meetings: DataFrame) -> DataFrame:
        """Filter meetings of entries ``x`` and ``y`` down to distinct pairs of sets ``a`` < ``b``.

        Each filter bounds the number of shingles that only one set has, if this is their first
        shingle in common. That holds at one meeting of every pair.
        """
        before = "x.place + y.place"
        flips = (
            f"bit_count(x.parity_{word} ^ y.parity_{word})"
            for word in range(_PARITY_WORDS)
        )
        length_filter = self._tolerates("abs(x.size - y.size)")
        positional_filter = self._tolerates(
            f"{before} + abs(x.size - x.place - y.size + y.place)"
        )
        suffix_filter = self._tolerates(f"{before} + {' + '.join(flips)}")
        return (
            meetings.filter(length_filter & positional_filter & suffix_filter)
            .selectExpr(
                "least(x.set_id, y.set_id) AS a", "greatest(x.set_id, y.set_id) AS b"
            )
            .filter("a <> b")
            .distinct()
        )

    def _tolerates(self, n_different: str) -> Column:
        """Tell whether sets ``x`` and ``y`` that differ in so many shingles reach the threshold."""
        above, below = self._threshold.as_integer_ratio()
        return F.expr(
            f"({n_different}) * {below + above} <= (x.size + y.size) * {below - above}"
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that link, with the sizes of their intersection and union."""
        sets = self.sets.selectExpr("set_id", "struct(n_shingles AS size, shared)")
        ends = [
            Lookup(sets.toDF(end, name), [end], stored=True)
            for end, name in zip("ab", "xy")
        ]
        both = resolve_foreign_keys(pairs, ends, ["a", "b"])
        both = with_column_evaluated_once(
            both, "n_common", F.expr("size(array_intersect(x.shared, y.shared))")
        )
        return both.filter(
            self._tolerates("x.size + y.size - 2 * n_common")
        ).selectExpr(
            "a",
            "b",
            "bigint(n_common) AS n_common",
            "x.size + y.size - n_common AS n_all",
        )


def _build_prefixes(sets: pa.Array, threshold: Fraction) -> pa.StructArray:
    """List the prefix of each set, given as its size followed by its shared shingles.

    Fixed pivots cut the hash space into parts, and an entry has a bit for each: whether the suffix
    after it has an odd number of shingles there. Where two bits differ, so do the suffixes.
    """
    values = sets.flatten().to_numpy()
    lengths = sets.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)
    sizes = values[offsets[:-1]]
    n_own = sizes - (lengths - 1)
    n_entries = prefix_length(sizes, threshold) - n_own
    entries = concat_ranges(offsets[:-1] + 1, n_entries)
    lasts = offsets[1:][lengths_to_row_indices(n_entries)] - 1
    columns = {"shingle": values[entries], "place": concat_ranges(n_own, n_entries)}
    for word in range(_PARITY_WORDS):
        in_word = (values >> 6) % _PARITY_WORDS == word
        parities = np.bitwise_xor.accumulate(in_word.astype(np.int64) << (values & 63))
        columns[f"parity_{word}"] = parities[lasts] ^ parities[entries]
    return struct_array(
        prefix=list_array(struct_array(**columns), lengths_to_offsets(n_entries))
    )
