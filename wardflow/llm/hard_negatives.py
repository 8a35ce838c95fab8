"""Hard negatives for contrastive training: vectors of another label that come close to an anchor's positives.

Scores are integer inner products. Most pairs are ruled out before their score is computed: each vector keeps the mean and the
deviation of its segments, and for segments of m components an inner product lies within m * (product of the means) plus or
minus m * (product of the deviations). A few long segments are looked at first, then more and shorter ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import written

#: Rows, and anchors, that one task compares at a time.
BLOCK = 32_768

#: Segments of a vector at each level of the summaries.
LEVELS = (4, 16)

_TILE = 2048


def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of the segments of each row, scaled so that products of two summaries bound the inner product.

    The first half of the columns belongs to the means, the second to the deviations.
    """
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * width))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    return np.concatenate([parts.mean(2), parts.std(2)], axis=1) * np.sqrt(width)


def pairs_between(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of an anchor and a row whose inner product lies from the anchor's ``low`` to its ``high``: positions and scores."""
    left, right = np.arange(len(anchors)), np.arange(len(rows))
    for segments in LEVELS:
        if segments >= anchors.shape[1] or not len(left) or not len(right):
            break
        a, r = summaries(anchors[left], segments), summaries(rows[right], segments)
        slack = 1e-9 * (1 + np.abs(a).sum(1).max() * np.abs(r).max())
        means, spread = a[:, :segments] @ r[:, :segments].T, a[:, segments:] @ r[:, segments:].T + slack
        open_pairs = (means + spread >= low[left, None]) & (means - spread <= high[left, None])
        left, right = left[open_pairs.any(1)], right[open_pairs.any(0)]
    scores = anchors[left] @ rows[right].T
    i, j = np.nonzero((scores >= low[left, None]) & (scores <= high[left, None]))
    return left[i], right[j], scores[i, j]


def _read(table: pa.Table, scale: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels, and vectors as whole numbers: each component times ``scale``, rounded down; shorter vectors end in zeros.

    Rows with a null or non-finite component are left out. Of rows that share an id the first one by label and vector counts.
    """
    table = table.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("tie", "ascending")])
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy()) if len(table) else np.zeros(0, np.int64)
    matrix = np.zeros((len(table), width))
    matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False) if len(table) else []
    usable = np.flatnonzero(np.isfinite(matrix).all(1))
    ids = table["vec_id"].to_numpy()[usable]
    usable = usable[np.append(True, np.diff(ids) > 0)[: len(ids)]]
    table = table.take(usable)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), np.floor(scale * matrix[usable]), table


def _tiles(positions: np.ndarray) -> Iterator[np.ndarray]:
    for first in range(0, len(positions), _TILE):
        yield positions[first : first + _TILE]


def _search(anchors: np.ndarray, rows: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, keep) -> tuple[np.ndarray, ...]:
    """Go through ``rows`` in tiles and keep the best pairs, raising the bar ``low`` as better ones are found.

    ``allowed(i, j)`` says which pairs count. ``keep(i, score)`` is given pairs in order of anchor, falling score and id; it returns
    which of them to keep, and the new bar of each anchor.
    """
    kept = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for part in _tiles(np.arange(len(rows))):
        i, j, score = pairs_between(anchors, rows[part], low, high)
        j = part[j]
        new = allowed(i, j)
        i, j, score = (np.concatenate(both) for both in zip(kept, (i[new], j[new], score[new])))
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        chosen, low = keep(i, score)
        kept = i[chosen], j[chosen], score[chosen]
    return kept


def _keep_first(k: int, n: int):
    """Keep the first ``k`` pairs of each of ``n`` anchors."""

    def keep(i: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(i, np.arange(n + 1))
        low = np.full(n, -np.inf)
        full = np.flatnonzero(np.diff(starts) >= k)
        low[full] = score[starts[full] + k - 1]
        return np.arange(len(i)) - starts[i] < k, low

    return keep


def _keep_below(k: int, least: np.ndarray, most: np.ndarray):
    """Keep the first ``k`` pairs that score from ``least`` to ``most``, for each column of these two (anchors by positives)."""

    def keep(i: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chosen, low = np.zeros(len(i), bool), np.full(len(least), np.inf)
        for down, up in zip(least.T, most.T):
            fits = np.flatnonzero((score >= down[i]) & (score <= up[i]))
            first, bar = _keep_first(k, len(least))(i[fits], score[fits])
            chosen[fits[first]] = True
            low = np.minimum(low, np.where(up >= down, np.maximum(down, bar), np.inf))
        return chosen, low

    return keep


def _differ(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    return left[i] != right[j]


def _compare(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, schema: str) -> DataFrame:
    """Give ``search`` every block of anchors with every block of rows; the blocks have a fixed size, however large the tables are."""
    row_blocks, anchor_blocks = max(1, -(-n_rows // BLOCK)), max(1, -(-n_anchors // BLOCK))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.select("*", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    asked = anchors.select("*", block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
    asked = asked.toDF(*asked.columns)  # new columns: both sides may come from one table
    keys = ["row_block", "anchor_block"]
    return asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(search, schema)


def _first_of(df: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For anchors and their best positives, the best rows of other labels that score almost as high as the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on them. The score of two rows is the inner
    product of their components times ``scale``, rounded down. An anchor's positives are its ``positives`` best rows of the same
    label; ties go to the smaller id. For each, the ``negatives`` best rows of other labels are returned whose score is at most the
    positive's and at least ``least_percent`` of it: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Of rows that share an id one
    counts. Shorter vectors are continued by zeros. Scores are exact while sums of products stay below 2 to the 53rd.
    """
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.xxhash64("embedding").alias("tie"), F.col("embedding").alias("vector"), is_anchor.alias("asked")
    ).where("vec_id is not null and label is not null and vector is not null")
    n_rows, n_anchors, width = rows.agg(F.count("*"), F.count_if("asked"), F.max(F.size("vector"))).first()
    anchors, rows, width = rows.where("asked").drop("asked"), rows.drop("asked"), width or 0

    def find_positives(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        a_id, a_label, a, _ = _read(asked, scale, width)
        r_id, r_label, r, _ = _read(dealt, scale, width)
        found = [(np.zeros(0, np.int64),) * 3]
        for label in np.unique(a_label):
            same = np.flatnonzero(r_label == label)
            for mine in _tiles(np.flatnonzero(a_label == label)):
                low, high = np.full(len(mine), -np.inf), np.full(len(mine), np.inf)
                other = partial(_differ, a_id[mine], r_id[same])
                i, j, score = _search(a[mine], r[same], r_id[same], low, high, other, _keep_first(positives, len(mine)))
                found.append((a_id[mine[i]], r_id[same[j]], score.astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["vec_id", "positive_id", "positive_score"])

    near = _compare(rows, anchors, n_rows, n_anchors, find_positives, "vec_id bigint, positive_id bigint, positive_score bigint")
    near = written(_first_of(near, ["vec_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    listed = near.groupBy("vec_id").agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))

    def find_negatives(asked: pa.Table, dealt: pa.Table) -> pa.Table:
        a_id, a_label, a, asked = _read(asked, scale, width)
        r_id, r_label, r, _ = _read(dealt, scale, width)
        found = [(np.zeros(0, np.int64),) * 4]
        own = asked["positives"].to_pylist()
        most = np.array([[p["positive_score"] for p in row] + [-1] * (positives - len(row)) for row in own], np.int64).reshape(-1, positives)
        least = np.where(most >= 0, -(-least_percent * most // 100), 0)  # a negative score leaves no room below it
        names = np.array([[p["positive_id"] for p in row] + [0] * (positives - len(row)) for row in own], np.int64).reshape(-1, positives)
        for mine in _tiles(np.arange(len(a_id))):
            down, up = least[mine], most[mine]
            low = np.where(up >= down, down, np.inf).min(1)
            other = partial(_differ, a_label[mine], r_label)
            i, j, score = _search(a[mine], r, r_id, low, up.max(1), other, _keep_below(negatives, down, up))
            for p in range(positives):
                fits = np.flatnonzero((score >= down[i, p]) & (score <= up[i, p]))
                first, _ = _keep_first(negatives, len(mine))(i[fits], score[fits])
                at = fits[first]
                found.append((a_id[mine[i[at]]], names[mine[i[at]], p], r_id[j[at]], score[at].astype(np.int64)))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["anchor_id", "positive_id", "negative_id", "negative_score"])

    schema = "anchor_id bigint, positive_id bigint, negative_id bigint, negative_score bigint"
    hard = _compare(rows, anchors.join(listed, "vec_id"), n_rows, n_anchors, find_negatives, schema)
    best = _first_of(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    scores = near.withColumnRenamed("vec_id", "anchor_id")
    return best.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
