import random
from collections import defaultdict
from itertools import pairwise

import pytest

from leafledger.operators import graph
from tests.support.tables import create_df, rows


@pytest.mark.parametrize("finishing_edges", [0, 40, 10_000])
def test_long_chains_stars_and_cycles_each_form_one_component(spark, finishing_edges):
    nodes = [f"n{i}" for i in random.Random(2).sample(range(999), 130)]
    chain = nodes[:90]
    star = nodes[90:120]
    cycle = nodes[120:128]
    pair = nodes[128:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [tuple(pair), tuple(pair[::-1]), ("alone", "alone"), ("half", None)]
    components = defaultdict(set)
    for node, label in rows(
        graph.connected_components(
            create_df(spark, "x string, y string", edges), finishing_edges
        )
    ):
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )


def test_resolve_chains_classifies_terminated_dangling_and_cyclic_chains(spark):
    next_by_id = {n: n - 1 for n in range(1, 70)} | {0: None}
    next_by_id |= {100: 101, 101: 999, 200: 200, 300: 301, 301: 302, 302: 303, 303: 301}
    resolved_df = graph.resolve_chains(
        create_df(spark, "id bigint, next bigint", next_by_id.items())
    )
    assert rows(resolved_df.filter("ending = 'end'"), "id", "target", "n_steps") == [
        (n, 0, n) for n in range(70)
    ]
    assert rows(resolved_df.filter("ending = 'dangling'"), "id") == [(100,), (101,)]
    assert rows(resolved_df.filter("ending = 'cycle'"), "id") == [
        (200,),
        (300,),
        (301,),
        (302,),
        (303,),
    ]
