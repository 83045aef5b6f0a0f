"""Accepting or rejecting web addresses by rules and, where none fits, by how their characters run.

Addresses that a rule decides are the examples for two variable-order Markov
models over characters, one of accepted and one of rejected addresses.  The
difference of an address's log-likelihoods under the two, divided by its length
and calibrated on examples kept out of the models, decides the others.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantledger.llm.tables import read_table

#: Addresses of each verdict that the models are fitted on, about.
SAMPLE_PER_VERDICT = 10_000
#: Characters of context at most.
ORDER = 4


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, where the path of the address starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


#: The rules that the crawl is filtered by.
RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
         Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _deciding(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct; NULL if none does."""
    found = F.lit(None)
    for r in sorted(rules, key=lambda r: (len(r.text), r.verdict == "block", r.text)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


class CharacterModel:
    """Interpolated Witten-Bell estimates of the next character after up to ``ORDER`` others."""

    def __init__(self, texts: list[str]):
        seen: Counter[str] = Counter()
        for text in texts:
            text = "\n" * ORDER + text
            for k in range(ORDER + 1):
                seen.update(text[i - k:i + 1] for i in range(ORDER, len(text)))
        total, kinds = Counter(), Counter()
        for gram, n in seen.items():
            total[gram[:-1]] += n
            kinds[gram[:-1]] += 1
        self.backoff = {c: kinds[c] / (total[c] + kinds[c]) for c in total}
        self.chance: dict[str, float] = {}
        for gram, n in sorted(seen.items(), key=lambda x: len(x[0])):
            context = gram[:-1]
            lower = self.chance[gram[1:]] if context else 1 / 0x110000
            self.chance[gram] = n / (total[context] + kinds[context]) + self.backoff[context] * lower

    def log_likelihood(self, text: str) -> float:
        text, total = "\n" * ORDER + text, 0.0
        for i in range(ORDER, len(text)):
            weight = 1.0
            for k in range(ORDER, -1, -1):
                chance = self.chance.get(text[i - k:i + 1])
                if chance is not None:
                    break
                weight *= self.backoff.get(text[i - k:i], 1.0)
            total += math.log(weight * (chance if chance is not None else 1 / 0x110000))
        return total


class AddressClassifier:
    """The chance that an address is acceptable, from examples of both verdicts."""

    def __init__(self, allowed: list[str], blocked: list[str]):
        fit = lambda texts: CharacterModel([t for k, t in enumerate(texts) if k % 4])
        self.allowed, self.blocked = fit(allowed), fit(blocked)
        self.slope, self.shift = 1.0, 0.0
        self._calibrate([(self.difference(t), label) for label, texts in ((1, allowed), (0, blocked)) for t in texts[::4]])

    def difference(self, url: str) -> float:
        return (self.allowed.log_likelihood(url) - self.blocked.log_likelihood(url)) / max(1, len(url))

    def _calibrate(self, points: list[tuple[float, int]]) -> None:
        """Fit chance = logistic(slope * difference + shift), both verdicts weighing the same, by damped Newton steps."""
        share = {label: sum(y == label for _, y in points) for label in (0, 1)}
        for _ in range(50):
            g0 = g1 = 0.0
            h00, h01, h11 = 1e-3, 0.0, 1e-3
            for x, y in points:
                weight, p = 1 / share[y], self._logistic(x)
                g0 += weight * (p - y)
                g1 += weight * (p - y) * x
                curve = weight * p * (1 - p)
                h00, h01, h11 = h00 + curve, h01 + curve * x, h11 + curve * x * x
            g1 += 1e-3 * self.slope
            det = h00 * h11 - h01 * h01
            self.shift -= (h11 * g0 - h01 * g1) / det
            self.slope -= (h00 * g1 - h01 * g0) / det

    def _logistic(self, difference: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * difference + self.shift))))

    def chance(self, url: str) -> float:
        return self._logistic(self.difference(url))


def judge_addresses(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url",
                    sample_per_verdict: int = SAMPLE_PER_VERDICT) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` and ``score``, in place of columns of these names.

    The longest fitting rule decides; of equally long ones, one that blocks.
    ``rule`` is its text, and NULL where the classifier decided; ``score`` is the
    classifier's chance that the address is acceptable, NULL where a rule
    decided.  A NULL address counts as empty.  Without examples of both verdicts
    all other addresses are allowed, with the score NULL.
    """
    host, path = address_parts(F.col(url_col))
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "score", "_url", "_decided")]
    judged = (pages.select(*others, F.coalesce(F.col(url_col), F.lit("")).alias("_url"), host.alias("host"), path.alias("path"))
              .withColumn("_decided", _deciding(rules)))
    examples = judged.where("_decided IS NOT NULL").select(F.col("_decided.verdict").alias("verdict"), F.col("_url").alias("url"))
    addresses = examples.select("verdict", F.xxhash64("url")).distinct()
    sizes = {r.verdict: r["count"] for r in addresses.groupBy("verdict").count().collect()}
    model = None
    if len(sizes) == 2:
        draw = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / (1 << 30)
        share = F.when(F.col("verdict") == "allow", sample_per_verdict / sizes["allow"]).otherwise(sample_per_verdict / sizes["block"])
        # repeated addresses are one example, so what one host repeats doesn't fill the sample
        drawn = examples.where(draw < share).distinct().orderBy(F.xxhash64("url"), "url").collect()
        texts = {v: [r.url for r in drawn if r.verdict == v] for v in sizes}
        if all(len(t) > 1 for t in texts.values()):
            model = pages.sparkSession.sparkContext.broadcast(AddressClassifier(texts["allow"], texts["block"]))
    score = F.lit(None).cast("double")
    if model is not None:
        @F.pandas_udf("double")
        def score_of(urls: pd.Series) -> pd.Series:
            return urls.map(model.value.chance)

        score = F.when(F.col("_decided").isNull(), score_of("_url"))
    return (judged.withColumn("score", score).withColumn("rule", F.col("_decided.rule"))
            .withColumn("verdict", F.coalesce("_decided.verdict", F.when(F.col("score") < 0.5, "block").otherwise("allow")))
            .select(*others, "host", "path", "rule", "verdict", "score"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the address of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_addresses(pages).select("page_id", "host", "path", "rule", "verdict", "score")
