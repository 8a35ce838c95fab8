"""Toxic passages: token log-odds, maximum-scoring segments, and extreme-value calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.arrow_text import text_blocks, utf8_buffer
from wardflow.llm.shingles import span_hashes, word_spans
from wardflow.session import written

#: Most labelled documents that a model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000

#: A word that the clean texts do not hold is also judged by its first characters: so many of them.
STEM_CHARACTERS = (3, 4, 5, 6)

#: How far, in standard deviations, a word must be more frequent in toxic texts than chance would have it.
LEAST_Z = 5.0

#: Least share of toxic ones among the texts with a toxic word.
LEAST_SHARE = 0.8

#: A stem is toxic by the same rules. One of fewer than ``LONG_STEM`` characters, which words of other meaning may share, must also
#: begin so many different words of toxic texts.
LEAST_WORDS = 6
LONG_STEM = 5

#: What a token without toxic weight takes from the score of a segment.
DRIFT = 0.05

_NOT_LETTERS = np.array([not (b >= 128 or chr(b).isalpha()) for b in range(256)])


@dataclass
class ToxicityModel:
    """Token weights, and what calibrates the scores of segments and documents."""

    words: np.ndarray  # ascending hashes of the toxic words, and of clean words with a toxic stem
    weights: np.ndarray  # of each: log-odds, or the negative drift of a clean one
    stems: np.ndarray  # ascending hashes of the toxic stems
    stem_weights: np.ndarray
    decay: float  # a clean text's best segment exceeds x with a chance that falls as exp(-decay * x)
    cut: float = 0.0  # evidence from which a document is more likely toxic than not

    def weigh(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The weight of each token: that of the whole word, or of its heaviest stem if the word is not listed."""
        weights = np.full(len(starts), -DRIFT, np.float32)
        place, known = _find(self.words, span_hashes(data, starts, ends))
        weights[known] = self.weights[place[known]]
        new = np.flatnonzero(~known) if len(self.stems) else []
        for stops, more in _stem_ends(data, starts, ends) if len(new) else ():
            longer = new[more[new] > 0]
            place, found = _find(self.stems, span_hashes(data, starts[longer], stops[longer]))
            weights[longer[found]] = np.maximum(weights[longer[found]], self.stem_weights[place[found]])
        return weights


def _find(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash stands in an ascending table, and whether it does."""
    if not len(table):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    place = np.minimum(np.searchsorted(table, hashes), len(table) - 1)
    return place, table[place] == hashes


def _stem_ends(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of stems: where the stem of each token ends, and how many more characters the token has."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    first, size = np.searchsorted(leads, starts), np.searchsorted(leads, ends) - np.searchsorted(leads, starts)
    for characters in STEM_CHARACTERS:
        yield np.minimum(ends, np.append(leads, len(data))[np.minimum(first + characters, len(leads))]), size - characters


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the tokens of all texts start and end, and the position of each text's first token.

    Tokens are whole letter runs. Chinese and Japanese set no spaces between words: there, each two neighbouring
    characters are a token.
    """
    signs = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    signs = signs[(data[signs] > 0xE3) | (data[np.minimum(signs + 1, len(data) - 1)] > 0x80)]  # E3 80: punctuation
    if not len(signs):
        return word_spans(data, offsets, _NOT_LETTERS)
    spaced = data.copy()
    for k in range(3):
        spaced[signs + k] = 32
    starts, ends, _ = word_spans(spaced, offsets, _NOT_LETTERS)
    text = np.searchsorted(offsets, signs, "right")
    paired = (np.diff(signs) == 3) & (np.diff(text) == 0)
    first, second = np.append(paired, False), np.append(False, paired)
    own = first | ~second  # the last character of a run is in the pair before it
    starts = np.concatenate((starts, signs[own]))
    ends = np.concatenate((ends, (signs + np.where(first, 6, 3))[own]))
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], np.searchsorted(starts[order], offsets)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, prior_texts: float = 1.0) -> np.ndarray:
    """Log-odds of each token in toxic against clean texts, from the numbers of texts that hold it.

    Counts are smoothed by a Dirichlet prior with the token's share of all texts, worth ``prior_texts`` texts.
    """
    prior = prior_texts * (toxic + clean) / (n_toxic + n_clean)
    return np.log((toxic + prior) / (n_toxic + prior_texts)) - np.log((clean + prior) / (n_clean + prior_texts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each word, by half and label, with the word's stems. Words are told apart by 64-bit hashes."""
    for batch in batches:
        kind = batch.column(1).to_numpy()
        data, offsets = utf8_buffer(batch.column(0))
        for first, last in text_blocks(offsets):
            own = data[offsets[first] : offsets[last]]
            starts, ends, at = _tokens(own, offsets[first : last + 1] - offsets[first])
            words, where, which = np.unique(span_hashes(own, starts, ends), return_index=True, return_inverse=True)
            text = np.repeat(np.arange(last - first), np.diff(at))
            pairs = np.unique(text * len(words) + which)  # a word counts once for each text
            seen = np.zeros((4, len(words)), np.int64)
            np.add.at(seen, (kind[first:last][pairs // max(len(words), 1)], pairs % max(len(words), 1)), 1)
            stems = []
            for stops, more in _stem_ends(own, starts, ends):
                hashes = span_hashes(own, starts, stops)[where].view(np.int64)
                stems.append(pa.array(hashes, mask=(more < 0)[where]))
            columns = [pa.array(words.view(np.int64)), *stems, *map(pa.array, seen)]
            yield pa.RecordBatch.from_arrays(columns, ["word", *_STEMS, *_SEEN])


_STEMS = [f"stem{n}" for n in STEM_CHARACTERS]
_SEEN = ["clean0", "toxic0", "clean1", "toxic1"]  # texts of each half of the labelled ones


def _fit(words: DataFrame, sizes: dict[str, int], halves: str) -> ToxicityModel:
    """Token weights from the texts of some ``halves``. Only toxic words and stems, and what they share, reach the driver."""
    n = {kind: sum(sizes[f"{kind}{h}"] for h in halves) for kind in ("clean", "toxic")}
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    if not all(n.values()):
        return ToxicityModel(*none, *none, 10.0)
    share = n["toxic"] / (n["toxic"] + n["clean"])
    clean, toxic, both = F.col("clean"), F.col("toxic"), F.col("clean") + F.col("toxic")
    marked = (toxic - both * share > LEAST_Z * F.sqrt(both * (share * (1 - share)))) & (toxic >= LEAST_SHARE * both)
    counted = words.select("word", F.array_compact(F.array(*_STEMS)).alias("stems"), *[sum(F.col(f"{k}{h}") for h in halves).alias(k) for k in n])
    # A word's stems stand in order of their length.
    of_stems = counted.select(F.posexplode("stems").alias("place", "stem"), "clean", "toxic").groupBy("place", "stem")
    of_stems = of_stems.agg(F.count_if(toxic > 0).alias("words"), F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = (F.col("words") >= LEAST_WORDS) | (F.col("place") >= STEM_CHARACTERS.index(LONG_STEM))
    stems = of_stems.where(marked & telling).select("stem", "clean", "toxic").toArrow()
    listed = stems["stem"].to_pylist()
    beside = (clean > 0) & F.arrays_overlap("stems", F.lit(listed).cast("array<bigint>")) if listed else F.lit(False)
    found = counted.where(marked | beside).select("word", "clean", "toxic", marked.alias("marked")).toArrow()

    def table(rows: pa.Table, key: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = rows[key].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        t, c = rows["toxic"].to_numpy()[order].astype(float), rows["clean"].to_numpy()[order].astype(float)
        return hashes[order], log_odds(t, c, n["toxic"], n["clean"]).astype(np.float32), c, order

    hashes, odds, seen, order = table(found, "word")
    toxic_ones = found["marked"].to_numpy(zero_copy_only=False)[order].astype(bool)
    odds[~toxic_ones] = -DRIFT
    stem_hashes, stem_odds, _, _ = table(stems, "stem")
    # The decay solves sum(p * exp(decay * weight)) = 1 over the token shares p of clean texts.
    total = counted.agg(F.sum("clean")).first()[0] or 1
    shares, weights = (seen[toxic_ones] + 0.1) / total, odds[toxic_ones].astype(float)
    low, high = 0.0, 10.0
    for _ in range(60):
        decay = (low + high) / 2
        chance = (shares * np.exp(decay * weights)).sum() + max(0.0, 1 - shares.sum()) * np.exp(-decay * DRIFT)
        low, high = (decay, high) if chance < 1 else (low, decay)
    return ToxicityModel(hashes, odds, stem_hashes, stem_odds, low or 1.0)


def _best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence that best parts toxic from clean documents, counting both kinds alike."""
    if toxic.all() or not toxic.any():
        return 0.0
    order = np.argsort(evidence, kind="stable")
    evidence, toxic = evidence[order], toxic[order]
    right = np.cumsum(~toxic) / (~toxic).sum() - np.cumsum(toxic) / toxic.sum()
    right[:-1][np.diff(evidence) == 0] = -np.inf
    k = int(right[:-1].argmax())
    return float(evidence[k] + evidence[k + 1]) / 2


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn toxic words from labelled documents: ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``most`` labels are used, chosen by a hash of the id; labels without a value are left out, and equal texts count once.
    A word is toxic if more toxic texts hold it than chance can explain. How much evidence makes a document toxic is settled on texts
    that the weights were not learned from: each half of them is scored by what the other half teaches. Without any toxic or any
    clean labelled text no token is toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)")
    known = known.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).where("text is not null")
    texts = texts.join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    kind = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int") * 2 + F.col("toxic")
    texts = written(texts.select("text", kind.alias("kind")), "labelled_texts")
    rows = ", ".join(f"{c} bigint" for c in ("word", *_STEMS, *_SEEN))
    counted = texts.mapInArrow(_count_words, rows).groupBy("word", *_STEMS).agg(*[F.sum(c).alias(c) for c in _SEEN])
    counted = written(counted, "word_counts")
    sizes = {name: 0 for name in _SEEN} | {_SEEN[r["kind"]]: r["count"] for r in texts.groupBy("kind").count().collect()}
    judged = []
    for half in (0, 1):
        other = texts.where(F.floor(F.col("kind") / 2) == half).select((F.col("kind") % 2).cast("bigint").alias("doc_id"), "text")
        judged.append(_scan(other, _fit(counted, sizes, str(1 - half))).select("doc_id", "evidence").toArrow())
    judged = pa.concat_tables(judged)
    model = _fit(counted, sizes, "01")
    model.cut = _best_cut(judged["evidence"].to_numpy(), judged["doc_id"].to_numpy() == 1)
    return model


def maximal_segments(scores: list[float], gaps: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as (first, last, score), in linear time.

    ``scores`` are its positive entries; ``gaps[k]`` is what lies between entry k - 1 and entry k, none of it
    positive. Every segment that scores more than all its parts, and cannot be
    extended, is found: candidates stay on a stack until a later sum shows that they join.
    """
    stack: list[tuple[int, int, float, float]] = []  # first, last, and the running sums before and after
    total = 0.0
    for k, (score, gap) in enumerate(zip(scores, gaps)):
        total += gap
        first, before = k, total
        total += score
        while stack:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j -= 1
            if j < 0 or stack[j][3] >= total:
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((first, k, before, total))
    return [(first, last, after - before) for first, last, before, after in stack]


def _scan(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxic passages of each text, and the evidence that they add up to; below 0, that of the most suspicious part."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            data, offsets = utf8_buffer(batch.column(1))
            totals, passages = [], []
            for first, last in text_blocks(offsets):
                low = offsets[first]
                own_data = data[low : offsets[last]]
                starts, ends, at = _tokens(own_data, offsets[first : last + 1] - low)
                weights = model.weigh(own_data, starts, ends)
                marked = np.flatnonzero(weights > 0)
                bounds = np.searchsorted(marked, at).tolist()
                for k in range(last - first):
                    chance = np.log(1 + int(at[k + 1] - at[k]))
                    own = marked[bounds[k] : bounds[k + 1]]
                    found, best = [], -chance - 1
                    if len(own):
                        gaps = (np.diff(own, prepend=own[0] - 1) - 1) * -DRIFT
                        for a, b, score in maximal_segments(weights[own].tolist(), gaps.tolist()):
                            evidence = model.decay * score - chance
                            best = max(best, evidence)
                            if evidence > 0:
                                begin, end = starts[own[a]] + low, ends[own[b]] + low
                                at_text = offsets[first + k]
                                found.append({"start": begin - at_text, "end": end - at_text, "evidence": evidence})
                    totals.append(sum(p["evidence"] for p in found) if found else best)
                    passages.append(found)
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
            columns = [batch.column(0), pa.array(totals, pa.float64()), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "evidence", "passages"])

    found = "array<struct<start: bigint, end: bigint, evidence: double>>"
    return docs.mapInArrow(scan, f"doc_id bigint, evidence double, passages {found}")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Find the toxic passages of whole texts and score each document from 0 to 1.

    Returns ``doc_id``, ``score`` and ``passages``, one row for each row of ``docs``. A passage has ``start`` and
    ``end`` in bytes of the UTF-8 text, and ``evidence``: by how much, in natural logarithms, chance would fail to bring
    such a segment about in a clean text of this length. The score is above 0.5 if all evidence exceeds the model's cut.
    Texts that are null, empty or without letters have no passage and a score below 0.5.
    """
    found = _scan(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), model)
    return found.select("doc_id", (1 / (1 + F.exp(F.lit(model.cut) - F.col("evidence")))).alias("score"), "passages")
