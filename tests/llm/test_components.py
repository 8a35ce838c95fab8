"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from wardflow.llm import components


def plain_roots(pairs):
    group = {n: {n} for pair in pairs for n in pair}
    for a, b in pairs:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(own) for n, own in group.items() if min(own) != n}


def shuffled(n, seed):
    ids = list(range(-n // 2, n - n // 2))
    random.Random(seed).shuffle(ids)
    return ids


CHAIN, HUB = shuffled(300, 1), shuffled(500, 2)
GRAPHS = {
    "nothing": [],
    "loops and repeated links": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "a long chain": list(zip(CHAIN, CHAIN[1:])),
    "one node linked with all": [(HUB[0], n) for n in HUB[1:]],
    "two hubs": [(250, n) for n in range(100)] + [(251, n) for n in range(100, 200)] + [(250, 251)],
    "sparse": [tuple(random.Random(k).choices(range(400), k=2)) for k in range(250)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_roots_equal_those_of_united_sets(spark, name):
    found = components.component_roots(spark.createDataFrame(GRAPHS[name], "a bigint, b bigint").repartition(5)).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.root for r in found} == plain_roots(GRAPHS[name])


def test_ties_of_one_part_equal_united_sets():
    rng = random.Random(4)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(50)]
    a, b = map(components.np.array, zip(*pairs))
    assert dict(zip(*map(lambda x: x.tolist(), components._tie(a, b)))) == plain_roots(pairs)
