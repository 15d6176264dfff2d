import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafledger.llm.arrays import (
    lengths_to_offsets,
    encode_varints,
    unique_with_inverse,
    mix_hashes,
    decode_varints,
)
from leafledger.llm.hash_counts import BLOCK_COLUMN, HashCounter
from leafledger.llm.tallies import ShuffleRoute
from tests.support.costs import costs
from tests.support.tables import create_df, rows

N_BLOCKS = 27


def generate_skewed_values(n_rows):
    """Generate records where a third of the rows share one hot key and one block is empty."""
    rng = random.Random(0)
    values = (0 if n % 3 == 0 else rng.randrange(n_rows // 2) for n in range(n_rows))
    return [
        (rng.randrange(1, N_BLOCKS), value, rng.choice([1, 1, 300])) for value in values
    ]


def run_counter(spark, records, counter):
    def hash_block(block):
        return (
            mix_hashes(block["value"].to_numpy().astype(np.uint64)),
            block["weight"].to_numpy(),
        )

    def with_totals(block, responses):
        totals = counter.totals(hash_block(block)[0], responses)
        return pa.table({"value": block["value"], "total": totals})

    df = create_df(spark, f"{BLOCK_COLUMN} int, value bigint, weight bigint", records)
    blocks = counter.deal(df).groupBy(BLOCK_COLUMN)
    cogrouped = blocks.cogroup(counter.answers(blocks, hash_block))
    return rows(cogrouped.applyInArrow(with_totals, "value bigint, total bigint"))


def reference_totals(records):
    totals = Counter()
    for _, value, weight in records:
        totals[value] += weight
    return totals


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 2**14])))
)
def test_varint_encoding_round_trips(lists):
    numbers = np.array([number for sublist in lists for number in sublist], np.int64)
    offsets = lengths_to_offsets(
        np.array([len(sublist) for sublist in lists], np.int64)
    )
    encoded = encode_varints(numbers, offsets)
    assert [array.tolist() for array in decode_varints(encoded)] == [
        list(numbers),
        list(offsets),
    ]
    assert [
        decode_varints(encoded[n : n + 1])[0].tolist() for n in range(len(lists))
    ] == lists


@given(st.lists(st.integers(0, 7)), st.integers(0, 60))
def test_unique_with_inverse_handles_any_bit_width(digits, shift):
    numbers = [digit << shift for digit in digits]
    distinct, inverse = unique_with_inverse(np.array(numbers, np.int64))
    assert (
        distinct.tolist() == sorted(set(numbers))
        and distinct[inverse].tolist() == numbers
    )


def test_small_varints_use_one_byte():
    encoded = encode_varints(np.array([0, 127, 300]), np.array([0, 3]))
    assert encoded.to_pylist() == [b"\x00\x7f\xac\x02"]


@pytest.mark.parametrize(
    "route", [ShuffleRoute(27, 1), ShuffleRoute(6, 2), ShuffleRoute(3, 3)]
)
def test_computes_total_for_every_row_with_bounded_shuffle_fan_out(spark, route):
    records = generate_skewed_values(6_000)
    ceiling = 1_000
    totals = reference_totals(records)
    with costs(spark) as metrics:
        actual = run_counter(
            spark, records, HashCounter(route, n_tasks=4, n_bits=32, ceiling=ceiling)
        )
    assert actual == sorted(
        (value, min(totals[value], ceiling)) for _, value, _ in records
    )
    n_shuffled_lists = metrics.rows_shuffled - len(records)
    assert n_shuffled_lists <= 2 * route.n_hops * route.n_buckets * route.fan_out


def test_hash_collisions_only_overcount_and_are_consistent_across_blocks(spark):
    records = generate_skewed_values(600)
    actual = set(
        run_counter(
            spark, records, HashCounter(ShuffleRoute(6, 2), 4, n_bits=1, ceiling=10**9)
        )
    )
    totals = reference_totals(records)
    assert len(actual) == len(totals) and actual != set(totals.items())
    assert all(total >= totals[value] for value, total in actual)
