"""Allow and block rules for URLs by host and path prefix, as a sort-merge range join in SQL operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.session import written

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Sorts after every character, so it closes the range of all keys with a given start.
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """The host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """The path: after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def _host_key(host: Column) -> Column:
    """The labels of a host from last to first, each closed by a slash, which no host can hold: subdomains start with their domain's key."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Find the rule that decides on each URL.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the URL's path starts with
    its own; the longest such rule wins. Returns ``page_id``, ``host``, ``path``, ``rule`` (its host and path, or null) and
    ``verdict``, one row for each row of ``pages``. URLs that are null or have no ``://`` have an empty host and path,
    which no rule fits. Of equal rules with different verdicts, block wins. An empty rule table leaves all
    to ``otherwise``.

    Under one path prefix, a rule covers a range of host keys, and ranges are nested or apart. Rules and URLs
    are sorted by key together. A sweep over them keeps the open rules on a stack, with one place for each
    number of host labels; the deepest open one fits best. Equal hosts with equal path starts are
    looked up once, so a much visited site costs no more than a small one.
    """
    rules = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    shape = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("size"))
    shape = shape.agg(F.sort_array(F.collect_set("labels")), F.sort_array(F.collect_set("size"))).first()
    labels, sizes = shape[0] or [1], shape[1] or [0]  # hosts have at most 127 labels

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("head", F.substring("path", 1, max(sizes)))
    heads = urls.select("host", "head").where("host != ''").distinct()
    prefixes = F.filter(
        F.transform(F.array(*map(F.lit, sizes)), lambda n: F.substring(F.col("head"), F.lit(1), n)),
        lambda p, i: F.char_length(p) == F.element_at(F.array(*map(F.lit, sizes)), i + 1),
    )
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = heads.select("host", "head", F.explode(prefixes).alias("prefix"))
    key = F.concat("prefix", F.lit("\0"), _host_key(F.col("host")))
    probes = probes.select("host", "head", key.alias("key")).select(
        F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"), "key", F.lit(1).alias("turn"), "host", "head",
        F.lit(None).cast("int").alias("place"), F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("open"),
    )

    name = F.concat("host", "path")
    opened = F.struct(F.char_length(name).alias("size"), name.alias("rule"), "verdict")
    closed = F.struct(F.lit(None).cast("int").alias("size"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    start = F.concat("path", F.lit("\0"), _host_key(F.col("host")))
    ends = F.explode(F.array(F.struct(start.alias("key"), opened.alias("open")), F.struct(F.concat(start, F.lit(_LAST)).alias("key"), closed.alias("open"))))
    events = rules.select(F.size(F.split("host", r"\.")).alias("place"), ends.alias("end"))
    events = events.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")).select(
        F.col("part").cast("bigint"), "end.key", F.lit(0).alias("turn"), F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("head"), "place", "end.open",
    )

    sweep = Window.partitionBy("part").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    stack = [F.last(F.when(F.col("place") == n, F.col("open")), ignorenulls=True).over(sweep) for n in reversed(labels)]
    top = F.coalesce(*[F.when(place["rule"].isNotNull(), place) for place in stack])
    swept = probes.union(events).select("host", "head", "turn", top.alias("top")).where("turn = 1 and top is not null")
    decided = written(swept.groupBy("host", "head").agg(F.max("top").alias("top")), "url_rules")
    return urls.join(decided, ["host", "head"], "left").select(
        "page_id", "host", "path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(otherwise)).alias("verdict")
    )
