"""Language of texts and of their parts: script ranges, word scores by letter groups, and a Viterbi path over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import mix64, text_blocks, utf8_buffer

#: About so many documents of each language are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 5_000

#: Letter groups are told apart by so many hash buckets, so a model holds this many weights for each language.
BUCKETS = 1 << 16

#: What a change of language within a text costs, in natural logarithms.
SWITCH_PENALTY = 12.0

#: A language is a candidate for a word if at least this share of its training letters is in the word's script.
LEAST_SHARE = 0.01

UNDETERMINED = "und"

# First code point of each range, and the script whose letters stand there.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0700, "other"), (0x0750, "Arabic"), (0x0780, "other"), (0x08A0, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x13A0, "other"), (0x1780, "Khmer"), (0x1800, "other"),
    (0x1C80, "Cyrillic"), (0x1C90, "Georgian"), (0x1CC0, "other"), (0x1D00, "Latin"), (0x1F00, "Greek"), (0x2000, "Latin"),
    (0x2C60, "Latin"), (0x2C80, "other"), (0x2DE0, "Cyrillic"), (0x2E00, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0x3130, "Hangul"),
    (0x3190, "Han"), (0x31F0, "Kana"), (0x3200, "Han"), (0xA000, "other"), (0xA640, "Cyrillic"), (0xA6A0, "other"), (0xA720, "Latin"),
    (0xA800, "other"), (0xAC00, "Hangul"), (0xD800, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"),
    (0xFB1D, "Hebrew"), (0xFB50, "Arabic"), (0xFE00, "other"), (0xFE70, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"),
    (0xFFA0, "Hangul"), (0x10000, "other"), (0x20000, "Han"), (0x32000, "other"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_UNSPACED = [SCRIPTS.index("Han"), SCRIPTS.index("Kana")]


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, its script, and whether it is a letter."""
    codes = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    lower = codes.copy()
    for c in np.flatnonzero(letter).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    starts = [start for start, _ in SCRIPT_RANGES]
    names = np.array([SCRIPTS.index(name) for _, name in SCRIPT_RANGES], np.uint8)
    return lower, names[np.searchsorted(starts, codes, "right") - 1], letter


@dataclass
class Words:
    """The words of a block of texts, and the letter groups of each word."""

    starts: np.ndarray  # first code point, counted over the whole block
    ends: np.ndarray
    texts: np.ndarray  # position of each word's text
    scripts: np.ndarray
    letters: np.ndarray  # position of each word's first letter among all letters
    grams: np.ndarray  # for each letter: buckets of the groups of two and three characters that end there
    finals: np.ndarray  # for each word: bucket of its last two letters and its end


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """The words of all texts, and where each text starts in code points.

    A word is a run of letters of one script. Chinese and Japanese set no spaces, so there each sign is a word.
    """
    lower, script_of, is_letter = _characters()
    texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
    text_starts = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    place = np.flatnonzero(is_letter[codes])
    codes = codes[place]
    script = script_of[codes]
    text = np.searchsorted(text_starts, place, "right") - 1
    first = np.ones(len(place), bool)  # whether a letter begins a word
    first[1:] = (np.diff(place) > 1) | (np.diff(script.astype(np.int16)) != 0) | (np.diff(text) > 0) | np.isin(script[1:], _UNSPACED)
    at = np.flatnonzero(first)
    stops = np.append(at, len(place))[1:]
    word = np.cumsum(first) - 1
    small = lower[codes].astype(np.uint64)
    back = np.arange(len(place)) - np.repeat(at, stops - at)
    pair = small.copy()
    pair[1:] |= np.where(back[1:] >= 1, small[:-1], 0) << np.uint64(21)
    triple = pair.copy()
    triple[2:] |= np.where(back[2:] >= 2, small[:-2], 0) << np.uint64(42)
    last = pair[stops - 1]
    *grams, finals = [
        (mix64(k) % np.uint64(BUCKETS)).astype(np.int32) for k in (pair | np.uint64(1 << 63), triple, last << np.uint64(21))
    ]
    ends = place[stops - 1] + 1
    return Words(place[at], ends, text[at], script[at], at, np.stack(grams), finals), text_starts


@dataclass
class LanguageModel:
    """What tells the languages apart."""

    languages: list[str]
    weights: np.ndarray  # logarithm of each letter group's share, by bucket and language
    barred: np.ndarray  # by script and language: what a word takes for a script that the language hardly uses
    known: np.ndarray  # by script: whether any language uses it

    def score(self, words: Words) -> np.ndarray:
        """The score of each word in each language."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        letters = self.weights.take(words.grams[0], 0)
        letters += self.weights.take(words.grams[1], 0)
        sums = np.add.reduceat(letters, words.letters, axis=0) + self.weights.take(words.finals, 0)
        return sums * self.known[words.scripts][:, None] + self.barred[words.scripts]


def fit_languages(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn the languages of documents with ``doc_id``, ``text`` and ``lang``; rows without text or language are left out.

    About ``most`` documents of each language are used, chosen by a hash of their id, so a rare language is learned from all of its
    documents. The driver receives at most ``BUCKETS`` counts for each language.
    """
    labelled = docs.select(F.xxhash64("doc_id", "text").alias("h"), F.col("text").cast("string"), F.col("lang").cast("string"))
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        empty = np.zeros((len(SCRIPTS), 0), np.float32)
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), empty, np.zeros(len(SCRIPTS), bool))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, most / sizes[lang]))])
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    chosen = labelled.where(F.pmod("h", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)).select("text", number[F.col("lang")].alias("n"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = BUCKETS + len(SCRIPTS)
        sums = np.zeros((len(languages), width), np.int64)
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(0))
            lang = batch.column(1).to_numpy()
            for first, last in text_blocks(offsets):
                words, _ = _words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
                own = lang[first:last][words.texts]
                for n in np.unique(own):
                    mine = own == n
                    letters = (words.ends - words.starts)[mine]
                    of_letters = np.repeat(mine, words.ends - words.starts)
                    for grams in (words.finals[mine], *words.grams[:, of_letters]):
                        sums[n, :BUCKETS] += np.bincount(grams, minlength=BUCKETS)
                    sums[n, BUCKETS:] += np.bincount(words.scripts[mine], letters, len(SCRIPTS)).astype(np.int64)
        n, bucket = np.nonzero(sums)
        columns = [pa.array(n, pa.int32()), pa.array(bucket, pa.int32()), pa.array(sums[n, bucket], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["n", "bucket", "seen"])

    counts = chosen.mapInArrow(count, "n int, bucket int, seen bigint").groupBy("n", "bucket").agg(F.sum("seen").alias("seen")).toArrow()
    table = np.zeros((BUCKETS + len(SCRIPTS), len(languages)))
    table[counts["bucket"].to_numpy(), counts["n"].to_numpy()] = counts["seen"].to_numpy()
    grams, scripts = table[:BUCKETS], table[BUCKETS:]
    smoothed = grams + 0.5
    weights = np.log(smoothed / smoothed.sum(0)).astype(np.float32)
    used = scripts >= LEAST_SHARE * np.maximum(scripts.sum(0), 1)
    known = used.any(1)
    return LanguageModel(languages, weights, np.where(used | ~known[:, None], 0, -1000).astype(np.float32), known)


def best_path(scores: np.ndarray, texts: np.ndarray, n_texts: int, penalty: float) -> np.ndarray:
    """The language of each word that gives each text its highest sum of scores, less ``penalty`` for every change.

    ``texts`` says which text a word belongs to, in ascending order. All texts advance together, one word at a time.
    """
    sizes = np.bincount(texts, minlength=n_texts)
    order = np.argsort(-sizes, kind="stable")
    firsts = (np.cumsum(sizes) - sizes)[order]
    active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # texts with more than t words
    stays = np.ones(scores.shape, bool)
    came = np.zeros(len(scores), np.int32)  # the best language of the word before
    path = np.zeros(len(scores), np.int32)
    best = np.zeros((n_texts, scores.shape[1]), np.float64)
    for t, n in enumerate(active.tolist()):
        at = firsts[:n] + t
        own = best[:n]
        if t:
            source = own.argmax(1)
            changed = own[np.arange(n), source][:, None] - penalty
            stays[at] = own >= changed
            came[at] = source
            np.maximum(own, changed, out=own)
        own += scores[at]
    now = best.argmax(1).astype(np.int32)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = firsts[:n] + t
        path[at] = now[:n]
        if t:
            now[:n] = np.where(stays[at, now[:n]], now[:n], came[at])
    return path


def _parts(offsets: np.ndarray, first: int, last: int) -> list[tuple[int, int]]:
    """Split the texts from ``first`` to ``last`` into runs of about a megabyte."""
    return [(first + a, first + b) for a, b in text_blocks(offsets[first : last + 1])]


def _scored(model: LanguageModel, data: np.ndarray, offsets: np.ndarray, a: int, b: int, first: int) -> tuple[np.ndarray, ...]:
    """Of the words of texts ``a`` to ``b``: start and end within their text, the text counted from ``first``, whether their script is known, and scores."""
    words, text_starts = _words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
    low = text_starts[words.texts]
    return words.starts - low, words.ends - low, words.texts + (a - first), model.known[words.scripts], model.score(words)


def label_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Find the languages of whole texts: ``doc_id``, ``lang``, ``score`` and ``spans``, one row for each row of ``docs``.

    ``spans`` lists the stretches of one language as ``start`` and ``end`` in code points, and ``lang``. ``lang`` is the
    language of most letters, and ``score`` the share of all letters that are in it; letters of a script that no learned language
    uses count for none. A text that is null or has no letter gets ``und``, a score of 0 and no spans, as does every text if
    the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    width = len(model.languages)
    most_bytes = (64 << 20) // max(4, width)  # of texts that advance together

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            langs, scores, spans = [], [], []
            for first, last in text_blocks(offsets, most_bytes):
                n = last - first
                read = [_scored(model, data, offsets, a, b, first) for a, b in _parts(offsets, first, last)]
                starts, ends, texts, known, score = (np.concatenate(columns) for columns in zip(*read))
                path = best_path(score, texts, n, penalty) if width else np.zeros(len(texts), np.int32)
                letters = ends - starts
                key = texts * (width + 1) + path
                found = np.bincount(key, letters * known, n * (width + 1)).reshape(n, -1)
                total = np.bincount(texts, letters, n)
                # Texts in scripts that no language uses still get the likeliest one.
                top = (found + 1e-9 * np.bincount(key, letters, n * (width + 1)).reshape(n, -1)).argmax(1)
                langs += names[np.where(total > 0, top, width)].tolist()
                scores += (found[np.arange(n), top] / np.maximum(total, 1)).tolist()
                at = np.flatnonzero(np.append(True, (np.diff(path) != 0) | (np.diff(texts) > 0))[: len(path)])
                stop = ends[np.append(at[1:], len(path))[: len(at)] - 1]
                rows = zip(starts[at].tolist(), stop.tolist(), names[path[at]])
                rows = [{"start": a, "end": b, "lang": lang} for a, b, lang in rows] if width else []
                bounds = np.searchsorted(texts[at], np.arange(n + 1)).tolist()
                spans += [rows[a:b] for a, b in zip(bounds, bounds[1:])]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", "score", "spans"])

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = "array<struct<start: bigint, end: bigint, lang: string>>"
    return columns.mapInArrow(label, f"doc_id bigint, lang string, score double, spans {found}")
