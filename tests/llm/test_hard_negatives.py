from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardflow.llm import hard_negatives
from wardflow.llm.hard_negatives import mine_hard_negatives, pairs_between, summaries

SCHEMA = "vec_id bigint, label int, embedding array<double>, rank int, tie string"


def plain(rows, anchors, positives=5, negatives=5):
    """The same rule by looking at every pair."""
    whole = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows}
    out = []
    for a in anchors:
        label, vector = whole[a]
        scores = sorted((-int(vector @ other), i) for i, (_, other) in whole.items() if i != a)
        for s, p in [(s, i) for s, i in scores if whole[i][0] == label][:positives]:
            fits = [(t, i) for t, i in scores if whole[i][0] != label and 80 * -s <= 100 * -t <= 100 * -s]
            out += [(a, p, rank, i, -s, -t) for rank, (t, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [32_768, 60])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "_TILE", 37)
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(400, 20)) + 1, 1)
    vectors[100:140] = vectors[7]  # ties
    rows = [(i, int(draw.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, found)) == plain(rows, range(0, 400, 5)) and len(found) > 500


def test_summaries_bound_every_inner_product():
    draw = np.random.default_rng(4)
    a, b = draw.normal(1, 3, (30, 37)), draw.normal(-1, 2, (40, 37))
    for segments in (1, 4, 16):
        x, y = summaries(a, segments), summaries(b, segments)
        middle, spread = x[:, :segments] @ y[:, :segments].T, x[:, segments:] @ y[:, segments:].T
        assert (np.abs(a @ b.T - middle) <= spread + 1e-6).all()
    i, j, score = pairs_between(a, b, np.full(30, 20.0), np.full(30, 50.0))
    assert set(zip(i, j)) == set(zip(*np.nonzero((a @ b.T >= 20) & (a @ b.T <= 50)))) and len(i)


def test_unusable_rows_take_no_part_and_repeated_ids_count_once(spark):
    good = [(0, 1, [1.0, 1.0]), (1, 1, [1.0, 0.9]), (2, 2, [1.0, 0.8]), (2, 2, [1.0, 0.8]), (0, 1, [1.0, 1.0])]
    odd = [(None, 1, [1.0, 1.0]), (3, None, [1.0, 1.0]), (4, 2, None), (5, 2, [1.0, None]), (6, 2, [1.0, float("nan")]), (7, 1, [float("inf"), 1.0]), (8, 2, [])]
    rows = spark.createDataFrame([(*r, 1, "x") for r in good + odd], SCHEMA)
    found = mine_hard_negatives(rows, F.lit(True)).where("anchor_id = 0").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256 + 256 * 230, 256 * 256 + 256 * 204)]
    assert mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(rows, F.lit(False)).count() == 0
