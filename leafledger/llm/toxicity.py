"""A bag-of-subwords toxicity classifier (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented as a bag of its words and their character n-grams. Each is hashed to a row of
an embedding table, the rows are averaged, and the average feeds a linear softmax layer. Both layers
are trained jointly. A misspelling shares most n-grams with the correct spelling, so the two have
similar vectors.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column
from leafledger.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    code_points,
    mark_run_starts,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    mix_hashes,
    split_words,
    struct_array,
)
from leafledger.llm.columns import to_utf8_bytes, with_arrow_columns

_N_EMBEDDING_ROWS = 1 << 20
_N_DIMENSIONS = 8
_NGRAM_LENGTHS = (3, 4, 5)

# Training runs at least this many full epochs, and more if needed to reach _MIN_STEPS.
_MIN_EPOCHS = 5
_MIN_STEPS = 400
_BATCH_SIZE = 64
_EMBEDDING_LEARNING_RATE = 1_000.0
_SOFTMAX_LEARNING_RATE = 1.0
# Critical value at p = 0.001 (chi-squared with one degree of freedom).
_G_TEST_CRITICAL_VALUE = 10.83
_EPSILON = 1e-30
# The log-odds that an untrained model gives every text.
_INITIAL_BIAS = -2.0
_TOXIC_DIRECTION = np.array([-1.0, 1.0])


class ToxicityModel(NamedTuple):
    """Subword ``embeddings``, and the ``weights`` and ``bias`` of a (clean, toxic) softmax."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_bytes: int = 16 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    seed: int = 0,
) -> ToxicityModel:
    """Train on up to ``max_examples`` untruncated labelled texts totalling at most ``max_bytes``.

    Sampling is class-balanced and based on a hash of the text, so the model does not depend on ids,
    row order or partitioning. Duplicate texts become one example with their mean label. Rows with a
    null id, or with a label other than 0 or 1, are ignored. If there are no examples, the model
    gives every text the same low score.
    """
    labels_df = labels.select(
        as_column(id_column).alias("id"),
        as_column(label_column).cast("double").alias("label"),
    ).filter("label IN (0, 1)")
    texts_df = docs.select(
        as_column(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    texts_df = texts_df.withColumn("draw", F.xxhash64("text", F.lit(seed)))

    class_sizes = dict(labels_df.groupBy("label").count().collect())
    class_size_expr = (
        f"if(label < 0.5, {class_sizes.get(0, 0)}D, {class_sizes.get(1, 0)}D)"
    )
    candidates = (
        texts_df.selectExpr("id", "draw", "length(text) AS size")
        .join(labels_df.distinct(), "id")
        .groupBy("draw")
        .agg(F.max("size"), F.avg("label").alias("label"))
        .orderBy(F.expr(f"shiftrightunsigned(draw, 1) * {class_size_expr}"), "draw")
        .take(max_examples)
    )
    label_by_hash, remaining_bytes = {}, max_bytes
    for text_hash, size, label in candidates:
        if size <= remaining_bytes:
            label_by_hash[text_hash], remaining_bytes = label, remaining_bytes - size

    sample_filter = f"draw IN ({', '.join(chain(['NULL'], map(str, label_by_hash)))})"
    sample = (
        texts_df.filter(sample_filter)
        .select("draw", "text")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    targets = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()]
    )
    return train(sample["text"].combine_chunks(), targets, seed)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the predicted probability (0 to 1) that the whole text is toxic.

    The score depends only on the text, so duplicates get equal scores and no shuffle is needed. A
    null text or one without words is scored from the bias alone. Empty input gives empty output.
    Other columns pass through, but an existing ``score`` is overwritten.
    """
    # Averaging commutes with the linear layer, so tasks need only one scalar per subword.
    subword_logits = model.embeddings @ (model.weights[:, 1] - model.weights[:, 0])
    bias = model.bias[1] - model.bias[0]

    def score_batch(texts: pa.Array) -> pa.StructArray:
        return struct_array(
            score=_toxic_probability(SubwordBags(texts).average(subword_logits) + bias)
        )

    return with_arrow_columns(
        docs, to_utf8_bytes(text_column), score_batch, "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving the input schema."""
    wrapped_df = docs.select(
        F.struct("*").alias("row"), as_column(text_column).alias("text")
    )
    return (
        score_toxicity(wrapped_df, model)
        .filter(F.col("score") < threshold)
        .select("row.*")
    )


def _toxic_probability(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of the toxic class, given the toxic minus the clean logit."""
    return np.exp(-np.logaddexp(0, -margins))


class SubwordBags:
    """Subword bags for a batch of texts. ``rows`` holds the embedding indices per distinct word."""

    def __init__(self, texts: pa.Array):
        words, self._codes, self._text_offsets = split_words(
            texts, ASCII_NON_ALPHANUMERIC
        )
        self.rows, self._word_offsets = _hash_subwords(words)
        n_subwords = np.diff(self._word_offsets)[self._codes]
        self.sizes = np.maximum(1, row_sums(n_subwords, self._text_offsets))

    def average(self, row_values: np.ndarray) -> np.ndarray:
        """Return the mean value of each bag, given one scalar per embedding row."""
        word_sums = row_sums(
            row_values[self.rows].astype(np.float64), self._word_offsets
        )
        return row_sums(word_sums[self._codes], self._text_offsets) / self.sizes

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, embedding row) pairs as two parallel arrays."""
        text_word_pairs = np.unique(
            lengths_to_row_indices(np.diff(self._text_offsets)) << 32 | self._codes
        )
        text_indices, word_indices = np.divmod(text_word_pairs, 1 << 32)
        lengths = np.diff(self._word_offsets)[word_indices]
        rows = self.rows[concat_ranges(self._word_offsets[word_indices], lengths)]
        pairs = np.sort(np.repeat(text_indices, lengths) << 32 | rows)
        pairs = pairs[mark_run_starts(pairs)]
        return pairs >> 32, pairs & 0xFFFFFFFF

    def keep_only(self, rows: np.ndarray) -> SubwordBags:
        """Keep ``rows``, reindexed from 0. Dropped rows still count in ``sizes``, as zero vectors."""
        new_indices = np.full(_N_EMBEDDING_ROWS, -1, np.int32)
        new_indices[rows] = np.arange(len(rows))
        keep_mask = new_indices[self.rows] >= 0
        self._word_offsets = lengths_to_offsets(keep_mask)[self._word_offsets]
        self.rows = new_indices[self.rows[keep_mask]]
        return self

    def gradient(self, text_gradients: np.ndarray, n_rows: int) -> np.ndarray:
        """Backpropagate gradients from the bag averages to the embedding rows."""
        word_gradients = np.bincount(
            self._codes,
            np.repeat(text_gradients / self.sizes, np.diff(self._text_offsets)),
        )
        return np.bincount(
            self.rows, np.repeat(word_gradients, np.diff(self._word_offsets)), n_rows
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each word, wrap it in ``<`` and ``>``, and hash the whole word and its n-grams."""
    wrapped_words = pc.binary_join_element_wise(
        "<", pc.utf8_lower(words.cast(pa.string())), ">", ""
    )
    chars = code_points(flatten_bytes(wrapped_words)[0].decode())
    lengths = pc.utf8_length(wrapped_words).to_numpy()
    offsets = lengths_to_offsets(lengths)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(chars))

    rows = np.full((len(chars), 1 + len(_NGRAM_LENGTHS)), -1, np.int32)
    ngram_hashes = np.zeros(len(chars), np.uint64)
    word_hashes = np.zeros(len(words), np.uint64)
    for length in range(1, max(_NGRAM_LENGTHS) + 1):
        ngram_hashes = mix_hashes(ngram_hashes + np.roll(chars, 1 - length))
        if length in _NGRAM_LENGTHS:
            in_bounds = remaining_chars >= length
            rows[in_bounds, _NGRAM_LENGTHS.index(length)] = (
                ngram_hashes[in_bounds] % _N_EMBEDDING_ROWS
            )
            word_hashes += row_sums(ngram_hashes * in_bounds, offsets)
    rows[offsets[:-1], -1] = mix_hashes(word_hashes) % _N_EMBEDDING_ROWS
    valid_mask = (rows >= 0).ravel()
    return rows.ravel()[valid_mask], lengths_to_offsets(
        row_sums(valid_mask, offsets * rows.shape[1])
    )


def train(texts: pa.Array, targets: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train both layers with mini-batch AdaGrad to minimize cross-entropy."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_N_EMBEDDING_ROWS, _N_DIMENSIONS), np.float32)
    weights = rng.normal(size=(_N_DIMENSIONS, 2))
    bias = np.array([0.0, _INITIAL_BIAS])
    if not len(texts):
        return ToxicityModel(embeddings, weights, bias)

    batch_indices = np.array_split(
        rng.permutation(len(texts)), -(-len(texts) // _BATCH_SIZE)
    )
    rates = _EMBEDDING_LEARNING_RATE * _compute_learning_rate_scales(
        (SubwordBags(texts.take(idx)), targets[idx]) for idx in batch_indices
    )
    trainable_rows = np.flatnonzero(rates)
    batches = [
        (SubwordBags(texts.take(idx)).keep_only(trainable_rows), targets[idx])
        for idx in batch_indices
    ]

    vectors = np.zeros((len(trainable_rows), _N_DIMENSIONS))
    rates = rates[trainable_rows, None]
    accumulators = [
        np.full((len(trainable_rows), 1), _EPSILON),
        np.full((1, 1), _EPSILON),
        np.full(1, _EPSILON),
    ]
    for bags, batch_targets in batches * max(
        _MIN_EPOCHS, -(-_MIN_STEPS // len(batches))
    ):
        params = vectors, weights, bias
        gradients = loss_gradients(ToxicityModel(*params), bags, batch_targets)
        updates = zip(
            params,
            gradients,
            (rates, _SOFTMAX_LEARNING_RATE, _SOFTMAX_LEARNING_RATE),
            (1, None, None),
        )
        for (param, gradient, rate, axis), accumulator in zip(
            updates, accumulators, strict=True
        ):
            accumulator += np.mean(gradient**2, axis, keepdims=True)
            param -= rate * gradient / np.sqrt(accumulator)
    embeddings[trainable_rows] = vectors
    return ToxicityModel(embeddings, weights, bias)


def loss_gradients(
    model: ToxicityModel, bags: SubwordBags, wanted: np.ndarray
) -> ToxicityModel:
    """Return the gradients of a batch's summed cross-entropy, given the target labels ``wanted``."""
    vectors, weights, bias = model
    direction = weights @ _TOXIC_DIRECTION
    errors = (
        _toxic_probability(bags.average(vectors @ direction) + bias @ _TOXIC_DIRECTION)
        - wanted
    )
    row_gradients = bags.gradient(errors, len(vectors))
    return ToxicityModel(
        np.outer(row_gradients, direction),
        np.outer(row_gradients @ vectors, _TOXIC_DIRECTION),
        errors.sum() * _TOXIC_DIRECTION,
    )


def _compute_learning_rate_scales(
    batches: Iterable[tuple[SubwordBags, np.ndarray]],
) -> np.ndarray:
    """Compute each embedding row's learning rate scale from the label odds of texts containing it.

    A few words determine the label, and averaging dilutes them among thousands. With a uniform
    learning rate the model overfits the sample instead. A row is therefore trained only if a G-test
    associates it with the label, at a rate that grows with the magnitude of its log odds ratio.
    """
    toxic_counts = np.zeros(_N_EMBEDDING_ROWS)
    doc_counts = np.zeros(_N_EMBEDDING_ROWS)
    for bags, targets in batches:
        text_indices, rows = bags.members()
        toxic_counts += np.bincount(rows, targets[text_indices], _N_EMBEDDING_ROWS)
        doc_counts += np.bincount(rows, minlength=_N_EMBEDDING_ROWS)
    prior = (toxic_counts.sum() + 1) / (doc_counts.sum() + 2)
    toxic_rate = np.clip(toxic_counts / np.maximum(doc_counts, 1), 1e-9, 1 - 1e-9)
    g_stat = 2 * (
        toxic_counts * np.log(toxic_rate / prior)
        + (doc_counts - toxic_counts) * np.log((1 - toxic_rate) / (1 - prior))
    )
    smoothed_rate = (toxic_counts + 2 * prior) / (doc_counts + 2)
    association = np.log(smoothed_rate / (1 - smoothed_rate) * (1 - prior) / prior) ** 4
    # Relax the threshold so that a sample too small to reach significance still trains its top rows.
    scales = association * (g_stat > min(_G_TEST_CRITICAL_VALUE, g_stat.max() / 3))
    return scales / max(scales.max(), 1)
