"""URL filters: host and path rules, and character models for the URLs no rule covers.

URLs that rules allow and those that rules block train one smoothed
variable-order Markov model each. A further URL is judged by the difference of
its log-likelihoods under the two models per character, against a cut
calibrated on rule-decided URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.scoring import add_scores

#: Symbols of a folded URL: start, letters, any digit, punctuation, anything else.
SYMBOLS = "^abcdefghijklmnopqrstuvwxyz0./-_?=&#:%*"
ORDER = 3


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in ASCII lower case; empty if there is none."""
    found = F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule(rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.net/en/``) that covers the columns host and path, or NULL.

    A rule covers its host and all subdomains where the path starts with the rule's.
    """
    cases = []
    for text in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = text.partition("/")
        cases.append(F.when(((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest), text))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def folded(url: Column) -> Column:
    """The URL in lower case and in ``SYMBOLS``, every digit as 0."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "[0-9]", "0"), "[^a-z0./\\-_?=&#:%]", "*")


def markov(counts: np.ndarray) -> np.ndarray:
    """P(last symbol | those before it) from n-gram counts; each order leans on the next lower one where it has seen little."""
    p = np.full(counts.shape[0], 1 / counts.shape[0])
    for order in range(counts.ndim):
        c = counts.sum(axis=tuple(range(counts.ndim - 1 - order)))
        kinds = (c > 0).sum(axis=-1, keepdims=True)
        p = (c + np.maximum(kinds, 1) * p) / (c.sum(axis=-1, keepdims=True) + np.maximum(kinds, 1))
    return p


class UrlModel:
    """Log-likelihood ratios of accepted and rejected URLs for every symbol after every context."""

    def __init__(self, accepted: np.ndarray, rejected: np.ndarray) -> None:
        self.ratio = (np.log(markov(accepted)) - np.log(markov(rejected))).astype(np.float32).ravel()
        self.code = np.full(256, len(SYMBOLS) - 1, dtype=np.int64)
        self.code[list(SYMBOLS.encode())] = np.arange(len(SYMBOLS))

    def score(self, urls: list) -> dict[str, np.ndarray]:
        """Mean log ratio per character of folded URLs; 0 for an empty one."""
        start = "^" * ORDER
        parts = [(start + u).encode("ascii", "replace") for u in urls]
        n = np.array([len(p) for p in parts])
        code = self.code[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        gram = code.copy()
        for k in range(1, ORDER + 1):
            gram[k:] += code[:-k] * len(SYMBOLS) ** k
        value = self.ratio[np.where(np.arange(len(gram)) - np.repeat(np.cumsum(n) - n, n) < ORDER, 0, gram)]
        value[np.arange(len(gram)) - np.repeat(np.cumsum(n) - n, n) < ORDER] = 0
        total = np.bincount(np.repeat(np.arange(len(parts)), n), value, minlength=len(parts))
        return {"score": total / np.maximum(n - ORDER, 1)}


def train(decided: DataFrame) -> UrlModel:
    """Count the n-grams of all rows of (url, verdict) with Spark; the model's size depends on the alphabet alone."""
    text = F.concat(F.lit("^" * ORDER), folded(F.col("url")))
    grams = (decided.select("verdict", text.alias("t")).where(F.length("t") > ORDER)
             .select("verdict", F.explode(F.transform(F.sequence(F.lit(1), F.length("t") - ORDER), lambda i: F.substring(F.col("t"), i, F.lit(ORDER + 1)))).alias("gram"))
             .groupBy("verdict", "gram").count())
    counts = {side: np.zeros((len(SYMBOLS),) * (ORDER + 1)) for side in ("allow", "block")}
    for r in grams.toLocalIterator():
        counts[r["verdict"]][tuple(SYMBOLS.index(c) for c in r["gram"])] = r["count"]
    return UrlModel(counts["allow"], counts["block"])


def calibrated(scored: DataFrame) -> float:
    """The cut that best separates scored rows of (score, verdict), both verdicts weighing alike; 0 unless both occur."""
    bins = scored.groupBy("verdict", F.round("score", 2).alias("score")).count().toPandas()
    table = bins.pivot_table(index="score", columns="verdict", values="count", aggfunc="sum", fill_value=0).sort_index()
    if not {"allow", "block"} <= set(table.columns):
        return 0.0
    blocked = np.concatenate([[0], table["block"].cumsum()]) / table["block"].sum()
    missed = np.concatenate([[0], table["allow"].cumsum()]) / table["allow"].sum()
    best = blocked - missed
    k = int(np.flatnonzero(best == best.max())[np.sum(best == best.max()) // 2])
    values = table.index.to_numpy()
    return float(values[0] - 0.01 if k == 0 else values[-1] + 0.01 if k == len(values) else (values[k - 1] + values[k]) / 2)


def judge(pages: DataFrame, allow: Sequence[str], block: Sequence[str], held: int = 10) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score to rows of (page_id, url).

    A rule decides where one fits. Other URLs, NULL and malformed ones
    included, are allowed when their score reaches the calibrated cut. One
    rule-decided URL in ``held`` is kept from the models for the calibration.
    Without any rule-decided URL all others score 0 and are allowed. Meant for
    up to some hundred rules.
    """
    rows = (pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
            .withColumn("rule", rule([*allow, *block])))
    by_rule = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
    decided = rows.select("url", by_rule.alias("verdict")).where("verdict IS NOT NULL")
    seen = F.pmod(F.xxhash64("url"), F.lit(held)) > 0
    model = train(decided.where(seen))
    scored = lambda df: add_scores(df.withColumn("_folded", folded(F.col("url"))), model, "score", "score double", "_score", "_folded").withColumn("score", F.col("_score.score"))
    cut = calibrated(scored(decided.where(~seen)))
    verdict = F.coalesce(by_rule, F.when(F.col("score") >= cut, "allow").otherwise("block"))
    return scored(rows).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")
