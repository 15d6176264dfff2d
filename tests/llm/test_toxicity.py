"""Tests for the toxicity classifier. The insults in these texts are synthetic test data."""

import random
import re
from collections import Counter
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pytest

from leafledger.llm import toxicity
from leafledger.llm.queries import toxicity_scores
from leafledger.llm.toxicity import (
    SubwordBags,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    write_tables,
)
from tests.support.tables import create_df, read_records, rows

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["nincompoop", "blockhead", "dunderhead"]
TEXTS = [
    f"{generate_text(n, 40, 300)} {INSULTS[n % 3] if n % 4 == 0 else ''}"
    for n in range(400)
]


@pytest.fixture(scope="module")
def labels(spark):
    valid_labels = [(n, int(n % 4 == 0)) for n in range(400)]
    return create_df(
        spark,
        LABEL_SCHEMA,
        [*valid_labels, valid_labels[0], (1, None), (None, 1), (2, 7), (999, 1)],
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(
        make_documents(spark, TEXTS, ["toxic", "label", "draw"]), labels
    )


def test_unseen_misspellings_score_like_original_words(spark, model):
    last_words = ["nincompooop", "BLOKHEAD!", "dunderhed", "cultivar", ""]
    docs = make_documents(
        spark,
        [f"{generate_text('new', 30, 300)} {word}" for word in last_words],
        ["score"],
    )
    scores = collect_by_id(score_toxicity(docs, model), "score")
    assert [score >= 0.7 for score in scores] == [True, True, True, False, False]
    assert rows(drop_toxic(docs, model, 0.7), "doc_id", "score") == [
        (3, "clash"),
        (4, "clash"),
    ]


def splitmix64_finalize(value):
    """Apply the SplitMix64 finalizer to an integer."""
    for shift, multiplier in [
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ]:
        value %= 2**64
        value = (value ^ value >> shift) * multiplier
    return value


@cache
def plain_subwords(word):
    token = f"<{word.lower()}>"
    ngrams = [
        token[start : start + n]
        for n in (3, 4, 5)
        for start in range(len(token) - n + 1)
    ]
    hashes = [
        reduce(lambda acc, char: splitmix64_finalize(acc + ord(char)), ngram, 0)
        for ngram in ngrams
    ]
    return [
        hash_value % 2**20 for hash_value in (*hashes, splitmix64_finalize(sum(hashes)))
    ]


def reference_mean_embedding(embeddings, text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or "")
    subword_ids = [subword_id for word in words for subword_id in plain_subwords(word)]
    return embeddings[subword_ids].sum(axis=0, dtype=float) / max(1, len(subword_ids))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = ["a blockhead a", "Été w1 a", ""]
    targets = [1, 0, 0.5]
    model = ToxicityModel(
        *(rng.normal(size=shape) for shape in [(2**20, 3), (3, 2), 2])
    )

    def compute_loss():
        means = np.array(
            [reference_mean_embedding(model.embeddings, text) for text in texts]
        )
        logits = means @ model.weights + model.bias
        probs = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        return -sum(
            (1 - y) * np.log(p[0]) + y * np.log(p[1]) for p, y in zip(probs, targets)
        )

    gradients = toxicity.loss_gradients(
        model, SubwordBags(pa.array(texts)), np.array(targets)
    )
    embedding_indices = [
        (row, 1) for word in ("a", "été", "unused") for row in plain_subwords(word)
    ]
    for layer, gradient, indices in zip(
        model, gradients, [embedding_indices, np.ndindex(3, 2), range(2)]
    ):
        for index in indices:
            base_loss = compute_loss()
            layer[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-6, abs=1e-4
            )


def test_training_uses_every_example_equally_often(monkeypatch):
    def spy_loss_gradients(
        model, bags, batch_targets, original=toxicity.loss_gradients
    ):
        seen.update(batch_targets.tolist())
        return original(model, bags, batch_targets)

    seen = Counter()
    targets = np.linspace(0, 1, 1_000)
    monkeypatch.setattr(toxicity, "loss_gradients", spy_loss_gradients)
    monkeypatch.setattr(toxicity, "_MIN_STEPS", 3)
    toxicity.train(pa.array([f"w{round(target)}" for target in targets]), targets)
    assert sorted(seen) == targets.tolist() and len(set(seen.values())) == 1


def test_score_matches_softmax_of_mean_embedding(spark, model):
    texts = [*EDGE_CASE_TEXTS, "w1 blockhead w2 w2", *TEXTS[:3]]
    means = np.array(
        [reference_mean_embedding(model.embeddings, text) for text in texts]
    )
    logits = means @ model.weights + model.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    scores = collect_by_id(score_toxicity(make_documents(spark, texts), model), "score")
    assert scores == pytest.approx(exp_logits[:, 1] / exp_logits.sum(axis=1), rel=1e-4)
    assert scores[0] == scores[1] == scores[2] < 0.5


def test_model_is_independent_of_ids_and_partitioning(spark, labels, model):
    docs = (
        make_documents(spark, TEXTS)
        .selectExpr("-doc_id AS doc_id", "text")
        .repartition(7)
    )
    refit_model = fit_toxicity(docs, labels.selectExpr("-doc_id AS doc_id", "toxic"))
    assert all(map(np.array_equal, refit_model, model))


def test_training_sample_respects_size_limits(spark, labels, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, targets, seed: (texts, targets)
    )
    texts, targets = fit_toxicity(
        make_documents(spark, TEXTS), labels, max_examples=100
    )
    assert len(texts) == 100 and 35 < targets.sum() < 65
    texts, _ = fit_toxicity(make_documents(spark, TEXTS), labels, max_bytes=5_000)
    assert 4_500 < texts.total_values_length <= 5_000


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    results = collect_by_id(
        toxicity_scores(spark, medium_dir), "held_out", "predicted", "score"
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_records(medium_dir, "labels")
    }
    held_out = np.array(
        [(toxic, results[n][1]) for n, toxic in true_labels.items() if results[n][0]]
    )
    n_true_positives = (held_out.sum(axis=1) == 2).sum()
    assert (
        n_true_positives >= 0.75 * held_out[:, 0].sum()
        and n_true_positives >= 0.9 * held_out[:, 1].sum()
    )

    rng = random.Random(0)
    docs = read_records(medium_dir, "documents")
    noisy_labels = [
        rng.randrange(2) if results[n][0] else toxic for n, toxic in true_labels.items()
    ]
    folder = write_tables(
        tmp_path,
        documents={name: [row[name] for row in docs] for name in ("doc_id", "text")},
        labels={"doc_id": list(true_labels), "toxic": noisy_labels},
    )
    assert (
        collect_by_id(toxicity_scores(spark, folder), "held_out", "predicted", "score")
        == results
    )
