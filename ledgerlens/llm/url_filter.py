"""URL filtering by rules, and by the words hidden in host names and paths.

Rules decide the URLs they fit.  All others are judged by a multinomial naive
Bayes model over words, which learns from the URLs that rules decided:

1. Word frequencies come from the text of all pages.
2. Names such as ``onlinecasino`` are split into words by the most probable
   segmentation under those frequencies (Viterbi).  Every distinct name is
   split once; only the words that occur in it are joined to it.
3. Word counts per verdict give each word its weight of evidence, and a URL's
   verdict is the sign of the sum over its host and path words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import read_table

#: Longest word that a name can be split into.
MAX_WORD = 20


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TAGS = r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&[a-z#0-9]+;"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    whole = F.when(url.contains("://"), url).otherwise("")
    host, path = (F.regexp_extract(whole, _URL, i) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matched_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``text`` or ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """``word, n``: lower-case words of all texts, markup removed, up to ``MAX_WORD`` letters."""
    plain = F.lower(F.regexp_replace(text, _TAGS, " "))
    words = texts.select(F.explode(F.split(plain, r"[^\p{L}]+")).alias("word"))
    return words.filter(F.length("word").between(1, MAX_WORD)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def segment(names: DataFrame, words: DataFrame) -> DataFrame:
    """``name, parts``: every distinct ``name`` split into its most probable words.

    Words that no text holds may be used too; they cost more the longer they
    are.  Empty and null names are left out.
    """
    total = words.agg(F.sum("n")).scalar()
    names = names.select("name").filter(F.length("name") > 0).distinct()
    ends = F.explode(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.length("name")),
                lambda i: F.transform(
                    F.sequence(F.lit(1), F.least(F.lit(MAX_WORD), F.length("name") - i + 1)),
                    lambda n: F.substring("name", i, n),
                ),
            )
        )
    )
    inside = names.select("name", ends.alias("word")).distinct().join(words, "word")
    known = inside.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.arrow_udf("array<string>")
    def split(names: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for name, known, total in names:
            rows = zip(name.to_pylist(), known.to_pylist(), total.to_pylist(), strict=True)
            yield pa.array([best_split(n, dict(k or ()), t or 1) for n, k, t in rows], pa.list_(pa.string()))

    return names.join(known, "name", "left").select("name", split("name", "known", total).alias("parts"))


def best_split(name: str, known: dict[str, int], total: int) -> list[str]:
    """The most probable words of ``name`` under unigram counts (Viterbi); on a tie the longest last word."""
    best, cut = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            n = known.get(name[start:end])
            cost = math.log(n / total) if n else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start] + cost, -start))
        score, start = max(options)
        best.append(score)
        cut.append(-start)
    words, end = [], len(name)
    while end:
        words.append(name[cut[end] : end])
        end = cut[end]
    return words[::-1]


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` and ``evidence`` for every row of ``pages``.

    ``rule`` is the longest rule that fits and decides the verdict, else null.
    ``evidence`` is the log odds of block against allow by the URL's words;
    0 or less allows, so a URL without words, or a table in which rules decide
    nothing, is allowed unless the model knows better.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns(
        {
            "rule": matched_rule(F.col("host"), F.col("path"), rules, "text"),
            "decided": matched_rule(F.col("host"), F.col("path"), rules, "verdict"),
        }
    )
    # Equal host and path give equal results, so everything below runs on distinct ones.
    distinct = urls.groupBy("host", "path", "decided").agg(F.count(F.lit(1)).alias("pages"))
    pieces = distinct.select(
        "host",
        "path",
        "decided",
        "pages",
        F.explode(
            F.concat(
                F.transform(F.split("host", r"[^\p{L}]+"), lambda x: F.struct(F.lit("host").alias("place"), x.alias("name"))),
                F.transform(
                    F.split(F.lower("path"), r"[^\p{L}]+"), lambda x: F.struct(F.lit("path").alias("place"), x.alias("name"))
                ),
            )
        ).alias("piece"),
    ).select("host", "path", "decided", "pages", "piece.*").filter(F.length("name") > 0)
    parts = segment(pieces, word_counts(pages, html))
    # Word counts per verdict, from counts per name so that common names cost one row each.
    named = pieces.groupBy("place", "name").agg(
        *(F.coalesce(F.sum(F.when(F.col("decided") == v, F.col("pages"))), F.lit(0)).alias(v) for v in ("allow", "block"))
    )
    words = named.join(parts, "name").select("place", "name", "allow", "block", F.explode("parts").alias("word"))
    counts = words.groupBy("place", "word").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    counts = counts.filter(F.col("allow") + F.col("block") > 0)  # other words say nothing
    share = lambda v: (F.col(v) + 1) / counts.agg(F.sum(v) + F.count(F.lit(1))).scalar()
    weights = counts.select("place", "word", (F.log(share("block")) - F.log(share("allow"))).alias("weight"))
    names = words.join(weights, ["place", "word"]).groupBy("place", "name").agg(F.sum("weight").alias("weight"))
    scored = pieces.join(names, ["place", "name"]).groupBy("host", "path").agg(F.sum("weight").alias("weight"))
    decided = lambda v: distinct.agg(F.coalesce(F.sum(F.when(F.col("decided") == v, F.col("pages"))), F.lit(0)) + 1).scalar()
    evidence = F.coalesce("weight", F.lit(0.0)) + F.log(decided("block") / decided("allow"))
    judged = urls.join(scored, ["host", "path"], "left").withColumn("evidence", evidence)
    learned = F.when(F.col("evidence") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "evidence")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block the URL of every crawled page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
