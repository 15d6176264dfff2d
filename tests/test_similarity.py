"""Test similarity joins against brute-force all-pairs comparison on synthetic strings and sets."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from leafledger.operators import joins
from leafledger.operators.sets import find_cooccurring_pairs, find_similar_sets
from tests.support.tables import create_df, rows

ALPHABET = "abé \N{DECIDUOUS TREE}"


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def generate_misspellings(seed):
    word_rng = random.Random(0)
    edit_rng = random.Random(seed)
    variants = set()
    for length in (0, 1, 2, 3, 5, 6, 7, 11, 12, 13, 24):
        word = "".join(word_rng.choices(ALPHABET, k=length))
        for n_edits in [0] + [1] * 8 + [2] * 14:
            text = word
            for _ in range(n_edits):
                pos = edit_rng.randrange(len(text) + 1)
                text = (
                    text[:pos]
                    + edit_rng.choice(["", "", *ALPHABET])
                    + text[pos + edit_rng.randrange(2) :]
                )
            variants.add(text)
    return sorted(variants)


def column(spark, texts):
    return create_df(spark, "text string", [(text,) for text in texts])


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 3)
    monkeypatch.setattr("leafledger.operators.sets._CHUNK_ITEMS", 4)


@pytest.mark.usefixtures("small_tiles")
def test_similar_sets_include_all_exact_and_near_duplicate_pairs(spark):
    sets = {f"copy {n}": set(range(40)) for n in range(5)}
    sets |= {f"edited {n}": set(range(1, 41)) for n in range(2)}
    sets |= {
        "at the limit": set(range(32)),
        "too far": set(range(10, 50)),
        "tiny": {99},
        "tiny too": {99},
    }
    members = [(name, item) for name, items in sets.items() for item in items] * 2
    expected = [
        (a, b, len(sets[a] & sets[b]), jaccard)
        for a, b in combinations(sorted(sets), 2)
        if (jaccard := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= 0.8
    ]
    assert (
        rows(find_similar_sets(create_df(spark, "name string, item int", members)))
        == expected
    )


@pytest.mark.usefixtures("small_tiles")
def test_cooccurring_pair_counts_are_exact(spark):
    rng = random.Random(4)
    members = {(rng.randrange(25), rng.randrange(30)) for _ in range(170)}
    members |= {(99, item) for item in range(5, 60)}
    groups = defaultdict(list)
    for group, item in sorted(members):
        groups[group].append(item)
    pair_counts = Counter(
        pair for items in groups.values() for pair in combinations(items, 2)
    )
    item_counts = Counter(item for _, item in members)
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )
    assert (
        rows(find_cooccurring_pairs(create_df(spark, "g int, i int", members)))
        == expected
    )


def test_skewed_group_does_not_cause_pair_explosion(spark):
    # Enumerating every pair in this group would produce five billion rows.
    skewed_group_df = spark.range(100_000).selectExpr("-1L AS g", "id")
    small_groups_df = spark.range(100_000).selectExpr("id div 2 AS g", "id")
    assert (
        find_cooccurring_pairs(skewed_group_df.union(small_groups_df)).count() == 50_000
    )


def test_threshold_too_low_for_lsh_bands_raises(spark):
    with pytest.raises(ValueError, match="would miss pairs"):
        find_similar_sets(create_df(spark, "name string, item string", []), 0.5)
