"""Judges URLs: by rules on host and path, and by a trained model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs. Its weights are a fixed-size vector, broadcast to the tasks that score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colonyframe.llm import words
from colonyframe.session import ship_package

#: Hashed n-gram features, and the lengths of the n-grams.
FEATURES = 1 << 16
NGRAMS = (3, 4, 5)
#: At most so many labelled URLs train the model.
MAX_TRAINING_URLS = 20_000

#: A small general table to start from where no labelled one is at hand: words of invented hosts, by subject.
UNWANTED_WORDS = {
    "gambling": "baccarat betting bingo blackjack casino jackpot lottery poker roulette slots sportsbook",
    "adult": "camgirls erotic escort fetish hentai hookup nude porn sex xxx",
    "medicines": "cialis pharmacy-online steroids tramadol viagra weightloss xanax",
    "money": "binary-options crypto-profit forex get-rich loans payday",
    "piracy": "crack keygen nulled serial-key torrent warez",
    "adverts": "adserver backlinks clickbait doorway linkfarm popunder tracker",
    "fakes": "counterfeit fake-id knockoff replica"}
ORDINARY_WORDS = {
    "arts": "architecture cinema dance design literature museum music opera painting photography poetry theatre",
    "knowledge": "archive dictionary encyclopedia history language library maps school translation university",
    "science": "astronomy biology chemistry climate ecology geology mathematics medicine physics research",
    "public life": "charity council embassy hospital ministry parliament police railway village volunteers",
    "leisure": "camping chess cooking cycling football gardening hiking knitting recipes sailing tennis travel",
    "media": "blog forum journal magazine news podcast radio television weather",
    "trade": "bakery bookshop carpenter furniture hotel insurance jobs restaurant software tools"}
_PLACES = ("https://{}.example.com/", "http://www.{}.example.net/en/12", "https://m.{}.example.org/a/7.html",
           "https://blog.{}.test/2020/post", "http://{}.test/?id=3", "https://www.site.test/{}/1")


def urls_of(words_by_subject: dict[str, str], label: int) -> list[tuple[str, int]]:
    return [(place.format(word), label) for listed in words_by_subject.values() for word in listed.split() for place in _PLACES]


def starter_urls() -> list[tuple[str, int]]:
    """Labelled URLs (1: unwanted) made from the two word lists. They know no site; use labelled URLs of your own
    crawl where you have some."""
    return urls_of(UNWANTED_WORDS, 1) + urls_of(ORDINARY_WORDS, 0)


class Rule(NamedTuple):
    """``verdict`` for a host and its subdomains, below a path prefix. ``pattern`` is host/path."""

    pattern: str
    verdict: str


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _fits(rule: Rule) -> Column:
    host, slash, path = rule.pattern.partition("/")
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)


def _features(host: str, path: str) -> np.ndarray:
    """Distinct hashed n-grams of host and path, kept apart by their first character."""
    found = [np.zeros(0, np.uint64)]
    for kind, text in (("h", f"^{host}$"), ("p", f"^{path}$")):
        data = np.frombuffer(text.encode(), np.uint8).astype(np.uint64) + np.uint64(256 * ord(kind))
        found += [words.runs(data, n) for n in NGRAMS]
    return np.unique(np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


def train(labelled: DataFrame, steps: int = 300, penalty: float = 1e-4) -> np.ndarray:
    """Weights (the last is the bias) from ``url`` and ``label`` (1: unwanted).

    Full-batch gradient steps over at most ``MAX_TRAINING_URLS`` rows, chosen by hash. Rows without
    a label are left out; without any rows the model allows everything.
    """
    chosen = (labelled.where(F.col("label").isNotNull()).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double"))
        .orderBy(F.xxhash64("host", "path"), "host", "path", "label").limit(MAX_TRAINING_URLS).collect())
    weights = np.zeros(FEATURES + 1)
    if not chosen:
        weights[-1] = -1
        return weights
    features = [_features(r.host, r.path) for r in chosen]
    label = np.array([r.label for r in chosen])
    row = np.repeat(np.arange(len(features)), [len(f) for f in features])
    column = np.concatenate(features)
    value = 1 / np.sqrt(np.array([len(f) for f in features]))[row]
    for _ in range(steps):
        score = np.bincount(row, weights[column] * value, len(features)) + weights[-1]
        error = 1 / (1 + np.exp(-score)) - label
        slope = np.bincount(column, error[row] * value, FEATURES) / len(features)
        weights[:-1] -= 20 * (slope + penalty * weights[:-1])
        weights[-1] -= error.mean()
    return weights


def judge(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule], threshold: float = 0.5) -> DataFrame:
    """Adds ``host, path, score, rule, verdict`` to rows with a ``url``.

    The fitting rule with the longest pattern decides; otherwise a ``score`` (probability of an
    unwanted URL) of at least ``threshold`` blocks. A null url has an empty host and path, which the
    model allows. Columns of these names in ``pages`` are replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(train(labelled))

    @F.pandas_udf("double")
    def score(host, path):
        model = weights.value
        out = np.empty(len(host))
        for i, (h, p) in enumerate(zip(host, path, strict=True)):
            found = _features(h, p)
            out[i] = model[found].sum() / max(1, len(found)) ** 0.5 + model[-1] if h or p else -np.inf
        return type(host)(1 / (1 + np.exp(-out)))

    judged = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.pattern)):  # the longest is tried first
        rule = F.when(_fits(r), r.pattern).otherwise(rule)
        verdict = F.when(_fits(r), r.verdict).otherwise(verdict)
    return judged.withColumn("score", score("host", "path")).withColumns({
        "rule": rule,
        "verdict": F.coalesce(verdict, F.when(F.col("score") >= threshold, "block").otherwise("allow"))})
