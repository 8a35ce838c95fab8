"""Personal data and credentials in texts: labelers vote, expectation-maximisation weighs them, a classifier decides.

Everything runs in SQL operators. Only counts of vote and feature patterns, of which there
is a fixed number, reach the Spark driver.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.session import written

# Runs are possessive, so a long one costs no stack and is tried once. A match may start within a run only where
# the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Runs of letters, digits and joining signs with at least eight characters: passwords, keys and tokens look like this.
CREDENTIAL = r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{8,}+"

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Words that announce a credential.
ANNOUNCING = ["password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "credential"]

#: What the names of well-known key formats start with.
KEY_STARTS = ["AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "xox", "AIza", "eyJ", "glpat-"]


def _spans(text: Column, pattern: str, kind: str, needed: str) -> Column:
    """All matches as an array of ``kind``, ``start``, ``end`` and ``hit``, in characters.

    The text between the matches tells where they start. Texts without ``needed`` are not searched.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    sizes = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda hit, gap: F.struct(hit.alias("hit"), F.char_length(gap).alias("gap")))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<kind:string,start:int,end:int,hit:string>>) as spans)")

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + one["gap"]
        end = start + F.char_length(one["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), one["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(sizes, empty, step)["spans"]
    return F.when(text.contains(needed) if len(needed) == 1 else text.rlike(needed), spans).otherwise(empty["spans"])


def _luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts twice, less nine beyond nine."""

    def add(total: Column, k: Column) -> Column:
        digit = F.substr(digits, -k, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(k % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def base_spans(text: Column) -> dict[str, Column]:
    """Emails, IP addresses, card and phone numbers by their patterns and checks."""
    cards = F.filter(
        _spans(text, CARD, "card", r"[0-9][\x20-]?[0-9]"),
        lambda s: F.char_length(F.translate(s["hit"], " -", "")).between(16, 19),
    )
    return {
        "email": _spans(text, EMAIL, "email", "@"),
        "ip": F.filter(_spans(text, IP, "ip", r"[0-9]\.[0-9]"), lambda s: s["hit"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        "card": F.filter(cards, lambda s: _luhn(F.translate(s["hit"], " -", ""))),
        "phone": F.filter(
            _spans(text, PHONE, "phone", "+"),
            lambda s: F.char_length(F.regexp_replace(s["hit"], "[^0-9]", "")).between(8, 15),
        ),
    }


def _votes(span: Column, before: Column) -> list[Column]:
    """What each labeler says of a possible credential: 1 for, -1 against, 0 for no opinion.

    A gazetteer of key formats, one of announcing words in the context, and two patterns: the mix of
    characters, and what links, numbers and compound words look like.
    """
    starts = "|".join(KEY_STARTS)
    words = "|".join(ANNOUNCING)
    mixed = span.rlike("[0-9]") & span.rlike("[A-Za-z]")
    return [
        F.when(span.rlike(f"^(?:{starts})"), 1).otherwise(0),
        F.when(F.concat(before, span).rlike(rf"(?i)(?:{words})[\"']?\s*[:=]"), 1).when(mixed, 0).otherwise(-1),
        F.when(mixed & (F.char_length(F.regexp_replace(span, "[^0-9]", "")) >= 3), 1).otherwise(-1),
        F.when(span.rlike(r"^[A-Za-z]?[a-z]+(?:[-_/][A-Za-z]?[a-z]*)*$|^[0-9_+/=-]+$"), -1).otherwise(0),
    ]


def _features(span: Column, before: Column) -> list[Column]:
    """Yes-or-no properties of a possible credential that the final classifier weighs."""
    digits = F.char_length(F.regexp_replace(span, "[^0-9]", ""))
    return [
        digits >= 3,
        span.rlike("[A-Za-z]"),
        F.char_length(span) >= 16,
        span.rlike("[0-9][A-Za-z]+[0-9]"),
        F.concat(before, span).rlike(r"[:=]"),
        span.rlike("^[A-Z0-9]+$"),
    ]


def fit_reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """How likely each vote pattern means a true span, learned from how often labelers agree.

    Expectation-maximisation: start from the majority, then in turn estimate how each labeler votes on true and on
    false spans, and from that how likely each pattern is true.
    """
    true = {v: 1 / (1 + exp(-2.0 * sum(v))) for v in counts}
    for _ in range(rounds):
        total = sum(counts.values())
        share = (sum(true[v] * n for v, n in counts.items()) + 1) / (total + 2)
        logs = {}
        for k in range(len(next(iter(counts), ()))):
            for vote, kind in product((-1, 0, 1), (True, False)):
                weight = {v: n * (true[v] if kind else 1 - true[v]) for v, n in counts.items()}
                hits = sum(w for v, w in weight.items() if v[k] == vote)
                logs[k, vote, kind] = log((hits + 0.1) / (sum(weight.values()) + 0.3))
        for v in counts:
            odds = log(share / (1 - share)) + sum(logs[k, x, True] - logs[k, x, False] for k, x in enumerate(v))
            true[v] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return true


def fit_classifier(rows: list[tuple[tuple[bool, ...], float, int]]) -> list[float]:
    """Weights of a logistic classifier over yes-or-no features, the last for the constant.

    ``rows`` has a feature pattern, the likelihood that it is true, and how many spans have it.
    """
    if not rows:
        return [0.0]
    weights = [0.0] * (len(rows[0][0]) + 1)
    total = sum(n for _, _, n in rows)
    for _ in range(3000):
        slope = [0.001 * w for w in weights]
        for pattern, truth, n in rows:
            x = [*map(float, pattern), 1.0]
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - truth
            slope = [s + error * n / total * v for s, v in zip(slope, x)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in whole texts: ``doc_id``, ``base`` and ``added``, one row for each row of ``docs``.

    ``base`` holds emails, IP addresses, card and phone numbers, ``added`` the credentials that the classifier takes for
    true, both as arrays of ``kind``, ``start``, ``end`` (in characters, end exclusive) and ``hit``. A null text counts as an
    empty one, which has none. Matches that fail their check are dropped.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    searched = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    possible = F.filter(
        _spans(F.col("text"), CREDENTIAL, "secret", r"[A-Za-z0-9_+/=-][0-9]|[0-9][A-Za-z_+/=-]"),
        lambda s: s["hit"].rlike("[0-9]"),
    )

    def before(s: Column) -> Column:
        return F.substr(F.col("text"), F.greatest(s["start"] - 15, F.lit(1)), F.least(s["start"], F.lit(16)))

    judged = F.transform(
        possible,
        lambda s: F.struct(
            s.alias("span"),
            F.array(*_votes(s["hit"], before(s))).alias("votes"),
            F.array(*_features(s["hit"], before(s))).alias("features"),
        ),
    )
    found = written(searched.select("doc_id", F.concat(*base_spans(F.col("text")).values()).alias("base"), judged.alias("possible")), "personal_data")

    patterns = found.select(F.explode("possible").alias("p")).groupBy("p.votes", "p.features").count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for r in patterns:
        counts[tuple(r.votes)] = counts.get(tuple(r.votes), 0) + r["count"]
    true = fit_reliabilities(counts)
    weights = fit_classifier([(tuple(r.features), true[tuple(r.votes)], r["count"]) for r in patterns])

    def accepted(p: Column) -> Column:
        score = F.lit(weights[-1])
        for k, w in enumerate(weights[:-1]):
            score = score + F.when(p["features"][k], w).otherwise(0.0)
        return score > 0

    added = F.transform(F.filter("possible", accepted), lambda p: p["span"])
    return found.select("doc_id", "base", added.alias("added"))
