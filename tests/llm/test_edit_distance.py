"""Edit distances of many texts at once, and how comparing a large group is shared out."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from wardflow.llm import edit_distance
from wardflow.llm.components import comparison_blocks
from wardflow.llm.edit_distance import near_texts


def _distance(a: np.ndarray, b: np.ndarray) -> int:
    places = np.arange(len(b) + 1)
    row = places
    for i, x in enumerate(a, 1):
        new = np.concatenate(([i], np.minimum(row[1:] + 1, row[:-1] + (b != x))))
        row = np.minimum.accumulate(new - places) + places
    return int(row[-1])


def test_near_texts_are_those_within_their_limit():
    rng = np.random.default_rng(5)
    for size in [0, 1, 5, 40, *rng.integers(0, 600, 20)]:
        text = rng.integers(97, 101, size).astype(np.uint8)
        others = []
        for edits in rng.integers(0, 40, 12):
            some = text.tolist()
            for at, cut, put in rng.integers(0, [len(some) + 1, 12, 12], (edits, 3)):
                some[at : at + cut] = rng.integers(97, 101, put).tolist()
            others.append(np.array(some, np.uint8))
        exact = np.array([_distance(text, other) for other in others])
        assert near_texts(text, others, exact).all()
        assert not near_texts(text, others, exact - 1).any()
        most = np.maximum(exact + rng.integers(-20, 20, 12), 0)
        assert (near_texts(text, others, most) == (exact <= most)).all()


def test_long_near_copies_are_told_without_distance_tables(monkeypatch):
    rng = np.random.default_rng(6)
    text = rng.integers(97, 123, 40_000).astype(np.uint8)
    copies = []
    for size in [1, 5, 60, 900]:
        for cut, put in [(size, 0), (0, size), (size, size), (size, size // 3)]:
            some = text.copy()
            some[rng.integers(0, len(some), 50)] = 65
            copies.append(np.concatenate((some[:20_000], rng.integers(97, 123, put).astype(np.uint8), some[20_000 + cut :])))
    tables = []
    monkeypatch.setattr(edit_distance, "_within", lambda longer, *_: tables.extend(longer) or np.zeros(len(longer), bool))
    assert near_texts(text, copies, np.full(len(copies), 1200)).all()
    assert not tables


def test_several_tasks_share_a_group_and_each_pair_is_compared_once(spark):
    grouped = spark.range(1, 60).select("id", F.lit(0).cast("bigint").alias("root"))
    sizes = spark.range(60).select("id", F.lit(1).alias("size"))
    tasks = {}
    for r in comparison_blocks(grouped, sizes, 1000, 1000, spread=4, few=10).collect():
        tasks.setdefault((r.left, r.right), []).append((r.id, r.block))
    assert len(tasks) == 10
    met = Counter()
    for (left, right), members in tasks.items():
        met.update(frozenset((a, b)) for (a, x), (b, y) in combinations(members, 2) if left == right or x != y)
    assert len(met) == 60 * 59 // 2 and set(met.values()) == {1}
