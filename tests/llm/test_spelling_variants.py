from __future__ import annotations

import random

import pytest

from wardflow.llm import spelling_variants
from wardflow.llm.spelling_variants import count_words, group_spellings


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts: dict[str, int]) -> set[tuple]:
    """The same rule by looking at every pair of words."""
    others = {w: [v for v in counts if near(v, w)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 10 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(others[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("part", [50_000, 40])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling_variants, "PART", part)  # a small one cuts hot parts into slices
    draw = random.Random(2)
    counts = {"".join(draw.choices("abé", k=draw.randint(1, 6))): 10 ** draw.randint(0, 6) for _ in range(300)}
    counts |= {"long" * 40 + w: 3 for w in ("", "x", "y", "xy")}
    rows = [(w, n, "x", 1) for w, n in counts.items()]
    found = group_spellings(spark.createDataFrame(rows, "word string, n bigint, near string, part int")).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == plain(counts)


def test_words_are_whole_letter_runs(spark, texts):
    docs = texts(["Garden gardeN's, GARDEN", None, "", "Übung übung übung x1garden2", "single", "漢" * 10])
    counted = {(r.word, r.n) for r in count_words(docs, letters=5, least=2).collect()}
    assert counted == {("garden", 4), ("übung", 2)}  # only A to Z are put in lower case
    assert count_words(docs.limit(0)).count() == 0


def test_empty_vocabulary_and_missing_words(spark):
    words = spark.createDataFrame([(None, 3), ("word", None), ("alone", 5)], "word string, n bigint")
    assert [tuple(r) for r in group_spellings(words).collect()] == [("alone", None, "alone", 5, 0, None)]
    assert group_spellings(words.limit(0)).count() == 0
