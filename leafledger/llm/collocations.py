"""Collocation mining, with phrases counted by prefix-free parsing (Boucher et al., 2019).

A sliding window, one word shorter than the longest phrase, is a trigger wherever its hash is
divisible by a fixed modulus. A chunk spans from one trigger through the next, so identical passages
produce identical chunks regardless of position, and every phrase is fully contained in a chunk. The
dictionary holds the distinct chunks and their frequencies in the parse. Phrases are counted once
per distinct chunk, weighted by its frequency. A phrase that starts in the overlap between two
chunks is assigned to the later chunk.

Nearly all phrases are rare, so the dictionary is processed in two passes. The first counts phrases
by truncated hash, which never undercounts. The second builds and counts the text of only those
phrases that may be frequent, so a hash collision adds a little work but never changes a count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.frames import as_column, with_expressions
from leafledger.llm.arrays import (
    TokenizedTexts,
    binary_array,
    bounded_slices,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    mix_hashes,
    split_words,
)
from leafledger.llm.columns import limit_arrow_batch_size, text_or_empty, to_utf8_bytes
from leafledger.llm.hash_counts import BLOCK_COLUMN, HashCounter, create_hash_counter
from leafledger.llm.tallies import PACKED_SCHEMA, ShuffleRoute, WeightedStrings
from leafledger.operators.joins import Lookup, resolve_foreign_keys
from leafledger.operators.ordered import number_rows
from leafledger.runtime import materialize

UNKNOWN_LANGUAGE = "und"

# Bytes that end a phrase, and bytes that separate the words within one.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_WORD_SEPARATORS = b" \t"
# ``n_shared`` is the number of trailing words in a chunk that overlap with the next chunk.
_CHUNK_DICTIONARY_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "chunk": pa.binary(),
        "n_shared": pa.int64(),
        "frequency": pa.int64(),
    }
)
# Bytes of text per processing slice, per bucket, and per buffer sorted by language.
_SLICE_BYTES = 2 << 20
_BUCKET_BYTES = 4 << 20
_SORT_BUFFER_BYTES = 16 << 20
# Sized so that a bucket's hash space roughly matches the number of phrases it receives.
_HASH_BITS = 21
# Frequent phrases are aggregated at every hop, so extra hops are cheaper than shorter lists.
_PHRASE_TEXT_FAN_OUT = 512


def mine_collocations(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    max_words: int = 4,
    min_count: int = 30,
    absorbed_share: float = 0.8,
    top: int = 2_000,
    trigger_one_in: int = 16,
) -> DataFrame:
    """Rank the ``top`` collocations in each language by Dice coefficient.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A ``phrase``
    occurs ``a`` times among the ``n`` words of its ``lang``. Splitting it into two parts that occur
    ``l`` and ``r`` times gives the Dice coefficient 2a / (l + r). Its ``score`` is the minimum over
    all splits, in integer millionths, with ties going to the earliest split.

    A phrase is dropped if a single longer candidate containing it has at least ``absorbed_share``
    of its count. ``rank`` is ordered by score, then count, then the phrase's bytes. See
    `count_phrases` for edge cases.
    """
    counts = count_phrases(
        docs,
        text_column=text_column,
        lang_column=lang_column,
        max_words=max_words,
        min_count=min_count,
        trigger_one_in=trigger_one_in,
    )
    # Every subphrase of a frequent phrase is also frequent, so this table has all required counts.
    counts = materialize(counts, "phrases")
    candidates = counts.selectExpr(
        "lang", "phrase", "f AS a", "split(phrase, ' ') AS words"
    )
    candidates = candidates.where("size(words) > 1")

    retained = _drop_subsumed_phrases(
        candidates, max_words, Fraction(str(absorbed_share))
    )
    scored = materialize(
        _find_weakest_splits(materialize(retained, "candidates"), counts), "scores"
    )
    scored = with_expressions(scored, by_score="-score", by_count="-a")
    sort_keys = ["by_score", "by_count", "phrase"]
    ranked = number_rows(scored, sort_keys, "rank", partition_by=["lang"]).where(
        f"rank <= {top}"
    )
    word_totals = counts.where("phrase = ''").selectExpr("lang", "f AS n")
    return ranked.join(word_totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def _drop_subsumed_phrases(
    candidates: DataFrame, max_words: int, threshold: Fraction
) -> DataFrame:
    subphrase_exprs = [
        f"if({length} < size(words) AND {start + length} <= size(words),"
        f" array_join(slice(words, {start + 1}, {length}), ' '), NULL)"
        for length in range(2, max_words + 1)
        for start in range(max_words - length + 1)
    ]
    subphrases = candidates.selectExpr(
        "lang", f"explode(array({', '.join(subphrase_exprs)})) AS phrase", "a"
    )
    enclosing_counts = (
        subphrases.dropna().groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    )
    return candidates.join(enclosing_counts, ["lang", "phrase"], "left").where(
        f"{_widen_to_decimal('coalesce(around, 0)')} * {threshold.denominator} < {_widen_to_decimal('a')} * {threshold.numerator}"
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = with_expressions(
        candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k"),
        head="substring_index(phrase, ' ', k)",
        rest="substring_index(phrase, ' ', k - size(words))",
    )
    lookups = [
        Lookup(
            counts.toDF("lang", key_column, count_column),
            ["lang", key_column],
            stored=True,
        )
        for key_column, count_column in (("head", "l"), ("rest", "r"))
    ]
    score_sql = f"{_widen_to_decimal('a')} * 2000000 div ({_widen_to_decimal('l')} + r)"
    weakest_split = F.expr(f"min(struct({score_sql} AS score, k, l, r)) AS cut")
    splits = resolve_foreign_keys(splits, lookups, ["phrase", "k"])
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "cut.*")
    )


def _widen_to_decimal(number: str) -> str:
    """Cast a 64-bit integer SQL expression to decimal so that multiplication does not overflow."""
    return f"CAST({number} AS decimal(20, 0))"


def count_phrases(
    docs: DataFrame,
    *,
    text_column: str = "text",
    lang_column: str = "lang",
    max_words: int = 4,
    min_count: int = 30,
    trigger_one_in: int = 16,
) -> DataFrame:
    """Return the count ``f`` of each frequent ``phrase`` of up to ``max_words`` words, per ``lang``.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never cross a line
    break or any of ``.,;:!?``. Occurrences may overlap. The empty phrase holds the total word count.
    Chunks average about ``trigger_one_in`` words excluding overlap; this does not affect the counts.

    A null language becomes 'und', null and empty texts have no words, and long texts are not
    truncated. Duplicate rows are each counted. Empty input returns no rows, and no other columns
    are read.
    """
    if max_words < 2 or min(min_count, trigger_one_in) < 1:
        raise ValueError(
            "Phrases need two words or more, and the other limits must be positive."
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    lang = F.coalesce(as_column(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(
        text_or_empty(lang).alias("lang"), to_utf8_bytes(text_column).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BUCKET_BYTES)
    )
    counter = create_hash_counter(spark, n_blocks, _HASH_BITS, ceiling=min_count)
    route = ShuffleRoute.to(n_blocks, _PHRASE_TEXT_FAN_OUT)

    parse = partial(
        _build_chunk_dictionary, window=max_words - 1, trigger_one_in=trigger_one_in
    )
    key_columns = _CHUNK_DICTIONARY_SCHEMA.names[:-1]
    chunks = texts.mapInArrow(parse, from_arrow_schema(_CHUNK_DICTIONARY_SCHEMA))
    dictionary = (
        counter.deal(
            chunks.withColumn(
                BLOCK_COLUMN, F.pmod(F.hash(*key_columns), F.lit(n_blocks))
            )
        )
        .groupBy(BLOCK_COLUMN, *key_columns)
        .agg(F.sum("frequency").alias("frequency"))
        .groupBy(BLOCK_COLUMN)
    )
    hash_counts = counter.answers(
        dictionary, lambda block: _hash_phrases(_extract_phrases(block, max_words))
    )
    packed = dictionary.cogroup(hash_counts).applyInArrow(
        lambda block, responses: _emit_frequent_phrases(
            block, responses, max_words, counter, route
        ),
        from_arrow_schema(PACKED_SCHEMA),
    )
    return route.totals(packed, min_count).toDF("lang", "phrase", "f")


def _batch_by_language(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into single-language batches, bounded by the byte size of ``column``."""
    buffered, n_bytes = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(buffered)
        codes = rows["lang"].dictionary_encode().indices.to_numpy()
        for group in np.split(
            np.argsort(codes, kind="stable"), np.bincount(codes).cumsum()[:-1]
        ):
            group = rows.take(group)
            for row_slice in bounded_slices(
                pc.binary_length(group[column]).to_numpy(), _SLICE_BYTES
            ):
                yield group[row_slice]

    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _SORT_BUFFER_BYTES:
            yield from flush()
            buffered, n_bytes = [], 0
    if buffered:
        yield from flush()


def _build_chunk_dictionary(
    batches: Iterable[pa.RecordBatch], window: int, trigger_one_in: int
) -> Iterator[pa.RecordBatch]:
    for rows in _batch_by_language(batches, "text"):
        chunks, overlaps = split_into_chunks(rows["text"], window, trigger_one_in)
        for n_shared in (0, window):
            selected = chunks.filter(overlaps == n_shared)
            distinct, frequencies = WeightedStrings.of(
                selected, np.ones(len(selected), np.int64)
            )
            lang, shared = (
                pa.repeat(value, len(distinct)) for value in (rows["lang"][0], n_shared)
            )
            yield pa.record_batch(
                [lang, distinct, shared, frequencies], schema=_CHUNK_DICTIONARY_SCHEMA
            )


def split_into_chunks(
    texts: pa.Array, window: int, trigger_one_in: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of ``texts`` in order, and each chunk's overlap with the next in words."""
    data, bounds = flatten_bytes(texts)
    is_delimiter = np.frombuffer(
        data.translate(bytes(byte in _PHRASE_DELIMITERS for byte in range(256))), bool
    )
    bounds = np.sort(np.append(bounds, np.flatnonzero(is_delimiter)))
    words = split_words(
        binary_array(data, bounds), _PHRASE_DELIMITERS + _WORD_SEPARATORS
    )

    word_hashes = words.hashes()
    hashes = np.zeros(len(words.codes), np.uint64)
    for step in range(window):
        hashes = mix_hashes(hashes + np.roll(word_hashes, -step))
    segment_sizes = np.diff(words.offsets)
    n_remaining = np.repeat(words.offsets[1:], segment_sizes) - np.arange(len(hashes))
    is_segment_start = n_remaining == np.repeat(segment_sizes, segment_sizes)
    starts = np.flatnonzero(
        is_segment_start | ((hashes % trigger_one_in == 0) & (n_remaining >= window))
    )

    strides = np.diff(starts, append=len(hashes))
    n_shared = np.where(strides < n_remaining[starts], window, 0)
    return (
        _join_words(words.distinct.take(words.codes), starts, strides + n_shared),
        n_shared,
    )


class _Phrases(NamedTuple):
    """Phrases of one language and ``length``, stored as ``starts`` offsets into chunk ``words``."""

    lang: str
    words: pa.Array
    length: int
    starts: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def tally(self, indices: np.ndarray) -> WeightedStrings:
        parts = (
            self.words.take(self.starts[indices] + step) for step in range(self.length)
        )
        return WeightedStrings.of(
            pc.binary_join_element_wise(*parts, b" "), self.weights[indices]
        )


def _extract_phrases(block: pa.Table, max_words: int) -> list[_Phrases]:
    """Return the phrases assigned to a block's chunks, grouped by language."""
    phrases = []
    for rows in _batch_by_language(block.combine_chunks().to_batches(), "chunk"):
        lang = rows["lang"][0].as_py()
        words = pc.split_pattern(rows["chunk"], " ")
        sizes = words.value_lengths().to_numpy()
        frequencies = rows["frequency"].to_numpy()
        offsets = lengths_to_offsets(sizes)
        strides = sizes - rows["n_shared"].to_numpy()
        word_hashes = TokenizedTexts.of(words.values, offsets).hashes()
        hashes = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        for length in range(1, max_words + 1):
            hashes = mix_hashes(hashes + np.roll(word_hashes, 1 - length))
            n_starts = np.clip(sizes - length + 1, 0, strides)
            starts = concat_ranges(offsets[:-1], n_starts)
            weights = np.repeat(frequencies, n_starts)
            phrases.append(
                _Phrases(lang, words.values, length, starts, hashes[starts], weights)
            )
    return phrases


def _hash_phrases(phrases: list[_Phrases]) -> tuple[np.ndarray, np.ndarray]:
    hashes, weights = zip(
        *((group.hashes, group.weights) for group in phrases), strict=True
    )
    return np.concatenate(hashes), np.concatenate(weights)


def _emit_frequent_phrases(
    block: pa.Table,
    responses: pa.Table,
    max_words: int,
    counter: HashCounter,
    route: ShuffleRoute,
) -> pa.Table:
    """Emit the text of phrases whose hash count reached the ceiling, plus the total word count."""
    phrases = _extract_phrases(block, max_words)
    totals = counter.totals(
        np.concatenate([group.hashes for group in phrases]), responses
    )
    totals = np.split(totals, np.cumsum([len(group.hashes) for group in phrases[:-1]]))
    packed = []
    for lang, lang_groups in groupby(
        zip(phrases, totals, strict=True), lambda pair: pair[0].lang
    ):
        partial_counts = []
        for group, hash_counts in lang_groups:
            partial_counts.append(
                group.tally(np.flatnonzero(hash_counts == counter.ceiling))
            )
            if group.length == 1:
                partial_counts.append(
                    WeightedStrings(pa.array([b""]), group.weights.sum(keepdims=True))
                )
        strings, weights = zip(*partial_counts, strict=True)
        phrase_counts = WeightedStrings.of(
            pa.concat_arrays(strings), np.concatenate(weights)
        )
        packed.append(route.pack(lang, phrase_counts, block[BLOCK_COLUMN][0].as_py()))
    return pa.Table.from_batches(packed, PACKED_SCHEMA)


def _join_words(words: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    word_lists = list_array(
        words.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
    return pc.binary_join(word_lists, b" ")
