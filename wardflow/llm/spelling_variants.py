"""Spelling variants in a vocabulary: words one edit apart, each led to the much more frequent word it was probably meant to be.

If two words differ by one edit, they agree in their first or in their second half. The vocabulary is dealt out by these halves,
and each part is searched in an FM-index over its words: one half is matched exactly, then the match is extended over the other
half with one error allowed. Matches grow from the end of a word to its start; for words that agree in their first half, the
index holds the reversed words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import written

#: Words that one task indexes, and words that it looks up, about.
PART = 50_000

LETTER_RUN = "([A-Za-z\\u00C0-\\u00FF]+)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, letters: int = 7, least: int = 2) -> DataFrame:
    """Count the words of whole texts: ``word`` and ``n``, for words of at least ``letters`` letters that occur ``least`` times.

    A word is a longest run of Latin letters, with A to Z in lower case. Null texts have no words.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTER_RUN))).alias("run"))
    seen = runs.where(F.char_length("run") >= letters).groupBy("run").agg(F.count("*").alias("n"))
    words = seen.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least)


def _joined(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each followed by a 0, and where each word starts."""
    codes = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
    return codes, np.cumsum([0, *(len(w) + 1 for w in words[:-1])])[: len(words)]


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; a suffix ends at its word's delimiter, and equal ones follow their words' order."""
    size, bits = len(text), max(1, int(text.max()).bit_length())
    width = 62 // bits
    padded = np.concatenate([text, np.zeros(width, text.dtype)])
    rank, inside = np.zeros(size, np.int64), np.ones(size, bool)
    for k in range(width):
        here = padded[k : k + size]
        inside &= here > 0
        rank = (rank << bits) | np.where(inside, here, 0)
    order = np.argsort(rank, kind="stable")
    while inside.any():  # suffixes longer than what their rank covers: double its reach
        rank[order] = np.cumsum(np.append(0, np.diff(rank[order]) > 0))
        ahead = np.minimum(np.arange(size) + width, size - 1)
        rank = rank * (size + 1) + np.where(inside, rank[ahead] + 1, 0)
        order = np.argsort(rank, kind="stable")
        inside, width = inside & inside[ahead], 2 * width
    return order


class WordIndex:
    """An FM-index over distinct words in ascending order, each ended by a delimiter."""

    def __init__(self, words: list[str]):
        codes, _ = _joined(words)
        self.letters = np.unique(codes)  # the delimiter, 0, comes first
        text = np.searchsorted(self.letters, codes).astype(np.int64)
        self.size, self.words = len(text), len(words)
        self.before = text[_suffix_order(text) - 1]  # the character before each suffix
        rows = np.argsort(self.before, kind="stable")
        self.places = self.before[rows] * (self.size + 1) + rows

    def symbols(self, codes: np.ndarray) -> np.ndarray:
        """The index's number of each character; characters that it does not hold get one that matches nothing."""
        at = np.minimum(np.searchsorted(self.letters, codes), len(self.letters) - 1)
        return np.where(self.letters[at] == codes, at, len(self.letters))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a character before each match: the ranks of suffixes that start with the longer one."""
        base = symbol * (self.size + 1)
        return np.searchsorted(self.places, base + low), np.searchsorted(self.places, base + high)

    def continuations(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All letters that stand before some match of each interval, as (interval, letter)."""
        n = len(self.letters)
        sizes = high - low
        few, many = np.flatnonzero(sizes <= n), np.flatnonzero(sizes > n)
        owner = np.repeat(few, sizes[few])
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few]) + low[owner]
        keys = np.unique(owner * n + self.before[rows])
        keys = np.concatenate([keys, (many[:, None] * n + np.arange(n)).ravel()])
        return keys[keys % n > 0] // n, keys[keys % n > 0] % n


@dataclass
class _Matches:
    """Partial matches: the word looked up, how many of its letters are still to match, and the interval of ranks."""

    word: np.ndarray
    left: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def pick(self, which: np.ndarray) -> _Matches:
        return _Matches(self.word[which], self.left[which], self.low[which], self.high[which])

    def extended(self, index: WordIndex, symbol: np.ndarray, taken: int = 1) -> _Matches:
        low, high = index.extend(symbol, self.low, self.high)
        return _Matches(self.word, self.left - taken, low, high).pick(low < high)


def near_words(index: WordIndex, words: list[str], exact: np.ndarray, skip_boundary: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find indexed words that agree with a word in its last ``exact`` letters and have one letter replaced or added before them.

    Returns positions of the word and of the found one, and whether that one is longer. ``skip_boundary`` leaves out words that
    can also be read as having the letter added right before the exact part: the search from the other side finds these.
    """
    codes, starts = _joined(words)
    text = index.symbols(codes)
    sizes = np.array([len(w) for w in words])
    n = len(words)
    now = _Matches(np.arange(n), sizes.copy(), np.zeros(n, np.int64), np.full(n, index.words))
    while (now.left > (sizes - exact)[now.word]).any():
        going = now.left > (sizes - exact)[now.word]
        more = now.pick(going)
        more = more.extended(index, text[starts[more.word] + more.left - 1])
        rest = now.pick(~going)
        now = _Matches(*(np.concatenate(both) for both in zip(vars(rest).values(), vars(more).values())))
    found = []
    first, run = True, np.full(n, -1)  # run: the letter that all of the other half has been so far
    while len(now.word):
        own = np.where(now.left > 0, text[starts[now.word] + now.left - 1], 0)
        at, letter = index.continuations(now.low, now.high)
        other = letter != own[at]
        branch = now.pick(at[other])
        letter = letter[other]
        replaced = branch.pick(branch.left > 0).extended(index, letter[branch.left > 0])
        if skip_boundary:
            allowed = np.zeros(len(letter), bool) if first else letter != run[branch.word]
            branch, letter = branch.pick(allowed), letter[allowed]
        for longer, matches in ((False, replaced), (True, branch.extended(index, letter, taken=0))):
            while len(matches.word):
                done = matches.pick(matches.left == 0)
                whole = done.extended(index, np.zeros(len(done.word), np.int64))
                found.append((whole.word, whole.low, np.full(len(whole.word), longer)))
                matches = matches.pick(matches.left > 0)
                matches = matches.extended(index, text[starts[matches.word] + matches.left - 1])
        now, own = now.pick(now.left > 0), own[now.left > 0]
        run[now.word] = own if first else np.where(run[now.word] == own, own, -1)
        first = False
        now = now.extended(index, own)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(column) for column in zip(*found))


def _search_part(table: pa.Table) -> pa.Table:
    """Per word of one part: the number of near words found here, and the most frequent one."""
    first_half = table["first_half"][0].as_py()
    spelled, counts = table["word"].to_pylist(), table["n"].to_numpy()
    turned = [w[::-1] for w in spelled] if first_half else spelled
    indexed, sought = table["indexed"].to_numpy(), table["sought"].to_numpy()
    known = {turned[k]: k for k in np.flatnonzero(indexed)}
    asked = list({turned[k]: k for k in np.flatnonzero(sought)}.values())
    order = sorted(known)
    rows = np.array([known[w] for w in order], np.int64)
    pairs = []
    index = WordIndex(order) if order else None
    for first in range(0, len(asked) if order else 0, 8192):
        mine = np.array(asked[first : first + 8192])
        sizes = np.array([len(turned[k]) for k in mine])
        exact = sizes // 2 if first_half else sizes - sizes // 2
        word, near, longer = near_words(index, [turned[k] for k in mine], exact, skip_boundary=first_half)
        word, near = mine[word], rows[near]
        pairs += [(word, near), (near[longer], word[longer])]
    word, near = (np.concatenate(column) for column in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    place = np.argsort(np.argsort(np.array(spelled, object), kind="stable")) if len(word) else word
    best = np.lexsort((place[near], -counts[near], word))
    word, near = word[best], near[best]
    heads = np.flatnonzero(np.append(True, np.diff(word) > 0)[: len(word)])
    columns = [
        table["word"].take(word[heads]),
        pa.array(np.diff(np.append(heads, len(word))), pa.int64()),
        table["word"].take(near[heads]),
        pa.array(counts[near[heads]], pa.int64()),
    ]
    return pa.table(columns, ["word", "n_near", "near", "near_n"])


def near_word_counts(words: DataFrame) -> DataFrame:
    """For each word with near ones: ``word``, ``n_near``, and the most frequent near word as ``near`` and ``near_n``."""
    def place(first_half: bool, longer: int) -> Column:
        short = F.char_length("word") - longer
        half = (short / 2).cast("int")
        text = F.substring("word", F.lit(1), half) if first_half else F.substring("word", half + longer + 1, short)
        sought = F.lit(longer == 0).alias("sought")
        return F.struct(F.lit(first_half).alias("first_half"), F.xxhash64(short, text).alias("key"), sought)

    # A word is compared with words as long or one letter longer, and with shorter ones by the halves that those would have.
    places = [place(first_half, longer) for first_half in (True, False) for longer in (0, 1)]
    parts = max(1, -(-4 * words.count() // PART))
    dealt = words.select("word", "n", F.explode(F.array(*places)).alias("p"))
    dealt = dealt.select("word", "n", "p.first_half", "p.sought", F.pmod("p.key", F.lit(parts)).alias("part"))
    # A part with a very common half is cut further: each slice of its words meets every other slice in a task of its own.
    sizes = dealt.groupBy("first_half", "part").agg(F.ceil(F.count("*") / (2 * PART)).cast("int").alias("slices"))
    own = F.pmod(F.xxhash64("word", F.lit(0)), "slices").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(own.alias("row"), k.alias("column")))
    turned = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.struct(k.alias("row"), own.alias("column")))
    cells = dealt.join(sizes, ["first_half", "part"]).withColumn("cell", F.explode(F.array_union(pairs, turned)))
    cells = cells.select(
        "first_half", "part", "cell.row", "cell.column", "word", "n",
        (F.col("sought") & (F.col("cell.row") == own)).alias("sought"), (F.col("cell.column") == own).alias("indexed"),
    )
    found = cells.groupBy("first_half", "part", "row", "column").applyInArrow(_search_part, "word string, n_near bigint, near string, near_n bigint")
    best = F.struct((-F.col("near_n")).alias("order"), "near")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Lead each word to the spelling it was probably meant to have.

    ``words`` has distinct ``word`` and its count ``n``; rows without a word or count are left out. Two words are near if one letter
    inserted, deleted or replaced makes them equal. A word's ``form`` is its most frequent near word (ties: the first in code-point
    order) if that is at least ``times`` as frequent, else null. ``root`` is where following the forms ends, the word itself if it
    has none. Also returned: ``n``, ``n_near`` (number of near words) and ``form_n`` (the form's count).
    """
    words = written(words.where("word is not null and n is not null").select("word", F.col("n").cast("bigint")), "words")
    judged = words.join(near_word_counts(words), "word", "left")
    chosen = F.col("near_n") >= times * F.col("n")
    judged = judged.select(
        "word", F.when(chosen, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(chosen, F.col("near_n")).alias("form_n"),
    )
    judged = written(judged, "forms")
    # Counts grow at least ``times``-fold along a chain of forms, so a few rounds, each doubling the reach, follow every chain to its end.
    leads = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = leads.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = written(leads.join(further, "root", "left"), "roots")
        leads = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            break
    return judged.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
