import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafledger.llm import collocations
from leafledger.llm.collocations import (
    split_into_chunks,
    count_phrases,
    mine_collocations,
)
from leafledger.llm.queries import phrase_collocations
from leafledger.llm.tallies import ShuffleRoute
from leafledger.statements import build_statement
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_sql
from tests.support.tables import count_row_occurrences, create_df, rows

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(records, max_words=4):
    counts = Counter()
    for lang, text in records:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for length in range(1, max_words + 1):
                for start in range(len(words) - length + 1):
                    counts[lang, " ".join(words[start : start + length])] += 1
    return counts


def reference_collocations(records, min_count, top):
    freqs = reference_counts(records)
    candidates = {
        key: freq for key, freq in freqs.items() if " " in key[1] and freq >= min_count
    }
    scored = {}
    for (lang, phrase), freq in candidates.items():
        containing_keys = (
            key
            for key in candidates
            if key[0] == lang and f" {phrase} " in f" {key[1]} "
        )
        if sum(100 * freqs[key] >= 80 * freq for key in containing_keys) == 1:
            words = phrase.split(" ")
            splits = [(words[:k], words[k:]) for k in range(1, len(words))]
            split_counts = [
                (freqs[lang, " ".join(head)], freqs[lang, " ".join(rest)])
                for head, rest in splits
            ]
            weakest = min(
                split_counts, key=lambda counts: 2_000_000 * freq // sum(counts)
            )
            scored.setdefault(lang, []).append(
                (-(2_000_000 * freq // sum(weakest)), -freq, phrase, weakest)
            )
    return [
        (lang, rank, phrase, -neg_freq, *weakest, freqs[lang, ""], -neg_score)
        for lang in sorted(scored)
        for rank, (neg_score, neg_freq, phrase, weakest) in enumerate(
            sorted(scored[lang])[:top], 1
        )
    ]


def generate_records(seed, n_texts):
    rng = random.Random(seed)
    fragments = ["New York", "new york city hall", "É É", "é", "a", "b", "😀 \uffff"]
    fragments += ["\t", ". ", ",", "\r"]
    weights = [3, 9, 2, 2, 9, 9, 1, 2, 2, 1, 1]
    sizes = (rng.randrange(60) for _ in range(n_texts))
    texts = (" ".join(rng.choices(fragments, weights, k=size)) for size in sizes)
    return [(rng.choice(["en", "en", "", None, "und"]), text) for text in texts]


@given(
    st.lists(st.text("abC .\t\né", max_size=60), max_size=4),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_every_phrase_belongs_to_exactly_one_chunk(texts, window, trigger_one_in):
    chunks, overlaps = split_into_chunks(
        pa.array(texts, pa.string()), window, trigger_one_in
    )
    actual = Counter()
    for chunk, overlap in zip(chunks.to_pylist(), overlaps, strict=True):
        words = chunk.decode().split(" ")
        for start in range(len(words) - overlap):
            ends = range(start, min(start + window + 1, len(words)) + 1)
            actual.update(("en", " ".join(words[start:end])) for end in ends)
    assert actual == reference_counts([("en", text) for text in texts], window + 1)


def test_shared_passage_produces_same_chunks_at_any_offset():
    texts = [
        f"{generate_text(n, n % 7)} {generate_text('shared', 2_000)} {generate_text(-n, 3)}"
        for n in range(100)
    ]
    chunks, _ = split_into_chunks(pa.array(texts), 3, 16)
    assert len(chunks) > 10_000 and len(chunks.unique()) < 500


@pytest.mark.parametrize(("trigger_one_in", "fan_out"), [(1, 8_192), (3, 2)])
def test_counts_match_brute_force_for_any_shuffle_fan_out(
    spark, monkeypatch, trigger_one_in, fan_out
):
    monkeypatch.setattr("leafledger.llm.tallies._MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(collocations, "_BUCKET_BYTES", 400_000)
    records = [
        *generate_records(0, 200),
        *(("en", text) for text in EDGE_CASE_TEXTS),
        ("en", "la " * 50_000),
    ]
    result_df = count_phrases(
        create_df(spark, TEXTS_SCHEMA, records),
        min_count=2,
        trigger_one_in=trigger_one_in,
    )
    assert rows(result_df) == sorted(
        (*key, n) for key, n in reference_counts(records).items() if n >= 2
    )


@pytest.mark.parametrize(("n_bits", "most_spelt"), [(0, 1.0), (21, 0.05)])
def test_hash_prefilter_prunes_rare_phrases_without_changing_counts(
    spark, monkeypatch, n_bits, most_spelt
):
    def spy_totals(route, packed, at_least, original_totals=ShuffleRoute.totals):
        shuffled_phrases.extend(rows(original_totals(route, packed, 1)))
        return original_totals(route, packed, at_least)

    shuffled_phrases = []
    monkeypatch.setattr(collocations, "_HASH_BITS", n_bits)
    monkeypatch.setattr(ShuffleRoute, "totals", spy_totals)
    rare_texts = (" ".join(f"w{n}x{k}" for k in range(100)) for n in range(100))
    records = [*generate_records(2, 100), *(("en", text) for text in rare_texts)]
    counts = reference_counts(records)
    result_df = count_phrases(create_df(spark, TEXTS_SCHEMA, records), min_count=10)
    assert rows(result_df) == sorted((*key, n) for key, n in counts.items() if n >= 10)
    assert len(shuffled_phrases) <= most_spelt * len(counts)


def test_shuffle_route_bounds_fan_out_per_task():
    assert [ShuffleRoute.to(n) for n in (1, 8_000, 25_000_000)] == [
        (1, 1),
        (8_000, 1),
        (5_000, 2),
    ]


def test_ranks_match_brute_force(spark, like_a_cluster):
    ties = (
        30 * [("tie", "z y, \uffff x, 😀 w")]
        + 24 * [("edge", "a b c")]
        + 6 * [("edge", "a b")]
    )
    records = generate_records(1, 300) + ties
    docs_df = create_df(spark, TEXTS_SCHEMA, records).selectExpr(
        "*", "1 AS phrase", "2 AS a", "3 AS sender"
    )
    result_df = mine_collocations(docs_df, min_count=20, top=40)
    assert rows(result_df) == reference_collocations(records, 20, 40)


def test_scores_stay_exact_beyond_64_bits(spark):
    freq = 2**62 + 1
    head_freq = 2**63 - 1
    rest_freq = 2**63 - 2
    word_counts = [("", "x", head_freq), ("", "y", rest_freq)]
    counts_df = create_df(spark, "lang string, phrase string, f bigint", word_counts)
    candidates_df = spark.sql(
        f"SELECT '' lang, 'x y' phrase, {freq}L a, array('x', 'y') words"
    )
    expected_score = 2_000_000 * freq // (head_freq + rest_freq)
    assert rows(
        collocations._find_weakest_splits(candidates_df, counts_df), "score"
    ) == [(expected_score,)]


@pytest.mark.parametrize("records", [[], [(None, None), ("en", ""), ("en", "...")]])
def test_input_without_words_returns_no_phrases(spark, records):
    assert rows(mine_collocations(create_df(spark, TEXTS_SCHEMA, records))) == []


def test_matches_reference_sql_on_sample_documents(spark, medium_dir):
    actual = phrase_collocations(spark, medium_dir).toArrow()
    expected = run_sql(medium_dir, build_statement("phrase_collocations"))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) > 100 and count_row_occurrences(actual) == count_row_occurrences(
        expected
    )
