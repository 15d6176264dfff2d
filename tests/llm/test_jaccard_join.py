import random
from fractions import Fraction
from itertools import combinations

import pytest

from leafledger.llm import jaccard_join as module
from leafledger.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support.tables import create_df, rows


def shingles(text, n_words):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - n_words + 1) if words else 0)
    return frozenset(tuple(words[start : start + n_words]) for start in starts)


def reference_links(shingle_sets, threshold):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and overlap >= Fraction(str(threshold)) * (len(x) + len(y) - overlap)
    ]


def generate_near_duplicate_sets(seed):
    """Generate clusters of edited copies from a small vocabulary, so many pairs fall near the threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(16):
        variants = [
            generate_text(cluster_id, rng.choice([2, 9, 21, 60, 150, 900]), 40).split()
        ]
        for _ in range(20):
            words = list(rng.choice(variants))
            for _ in range(rng.randrange(2 + len(words) // 60)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randrange(2)] = generate_text(
                    pos, pos % 2, 80
                ).split()
            variants.append(words)
        texts += [rng.choice(" \n").join(words) for words in variants]
    rng.shuffle(texts)
    return [*texts, texts[0].upper(), *EDGE_CASE_TEXTS, None, LONG_TEXT[5_000:]]


@pytest.mark.parametrize(
    ("n_words", "threshold", "big"), [(3, 0.9, True), (1, 0.7, False)]
)
def test_components_match_brute_force(
    spark, request, monkeypatch, n_words, threshold, big
):
    if big:
        request.getfixturevalue("like_a_cluster")
        monkeypatch.setattr("leafledger.llm.shingles._BLOCK_BYTES", 150_000)
        monkeypatch.setattr("leafledger.llm.tallies._MAX_FAN_OUT", 5)
    texts = generate_near_duplicate_sets(n_words)
    shingle_sets = [shingles(text, n_words) for text in texts]
    components = list(range(len(texts)))
    for a, b in reference_links(shingle_sets, threshold):
        low, high = sorted((components[a], components[b]))
        components = [low if label == high else label for label in components]

    docs = make_documents(spark, texts, ["component_id", "block", "set_id", "row_no"])
    result_df = jaccard_components(docs, n_words, threshold)
    assert collect_by_id(result_df, "n_shingles", "component_id") == list(
        zip(map(len, shingle_sets), components)
    )


def test_join_returns_each_link_between_classes_once(spark):
    texts = generate_near_duplicate_sets("links")
    shingle_sets = [shingles(text, 5) for text in texts]
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    members_df, links_df = jaccard_join(make_documents(spark, texts))
    assert collect_by_id(members_df, "class_id") == class_ids
    assert rows(links_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in reference_links(shingle_sets, 0.8)
        if (class_ids[a], class_ids[b]) == (a, b)
    ]


def test_verification_scales_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    def spy_verify(self, pairs_df, original_verify=module._JoinTables.verify):
        verified_pairs.extend(rows(pairs_df))
        return original_verify(self, pairs_df)

    verified_pairs = []
    monkeypatch.setattr(module._JoinTables, "verify", spy_verify)
    texts = [f"{generate_text(0, 200)} mirror {n}" for n in range(3_000)] + [
        generate_text(1, 50)
    ] * 1_500
    result_df = jaccard_components(make_documents(spark, texts))
    assert collect_by_id(result_df, "component_id") == [0] * 3_000 + [3_000] * 1_500
    assert len(verified_pairs) == len(set(verified_pairs)) < 3_000


def test_candidate_generation_scales_linearly_for_templated_texts(spark, monkeypatch):
    def spy_candidates(
        self, matches_df, original_candidates=module._JoinTables.candidates
    ):
        match_counts[-1] += matches_df.count()
        return original_candidates(self, matches_df)

    match_counts = []
    monkeypatch.setattr(module._JoinTables, "candidates", spy_candidates)
    for n_texts in (1_000, 2_000):
        match_counts.append(0)
        # Texts with six unique words never link. The two with five do link, and are indexed.
        suffixes = [
            " ".join(f"t{n}x{k}" for k in range(5 + (n > 1))) for n in range(n_texts)
        ]
        docs = make_documents(
            spark, [f"{generate_text(0, 96)} {suffix}" for suffix in suffixes]
        )
        result_df = jaccard_components(docs, 3, 0.9)
        assert collect_by_id(result_df, "component_id") == [0, 0, *range(2, n_texts)]
    assert match_counts[1] < 2.1 * match_counts[0] < 100_000


def test_dedup_threshold_is_inclusive_and_keeps_one_row_per_group(spark):
    records = [
        (4, "a b c d e"),
        (3, "a b c d"),
        (None, "A B C D"),
        (9, "a b c"),
        (9, "a b c"),
    ]
    records += [(None, "x"), (5, None), (6, None)]
    docs = create_df(spark, DOCUMENTS, records).selectExpr("*", "'own' AS kept")
    deduped_df = drop_near_duplicates(docs, n_words=1, threshold=0.8)
    expected = [(None, "x"), (3, "a b c d"), (5, None), (6, None), (9, "a b c")]
    assert rows(deduped_df) == [(*row, "own") for row in expected]
