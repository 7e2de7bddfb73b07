"""Near-duplicate documents by dart-throwing weighted MinHash.

A document is the multiset of its shingles of five words. Every shingle, once
for each time it occurs, owns a strip on which darts fall at random moments;
the hash of the shingle decides when, and at which coordinate of the signature
each dart counts. A document's signature holds the earliest dart at every
coordinate, so two documents agree at a coordinate with probability equal to
their weighted Jaccard similarity. Only darts early enough to matter are
thrown: about k ln k for a whole document, however long it is.

Signatures are cut into bands; documents that share a band are compared by
their exact similarity.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.llm.components import components
from martlake.session import keep
from martlake.llm.texts import Words, mix, slices, text_lengths

WORDS, BANDS, ROWS = 5, 30, 6
ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of five words of each text, and its text; a shorter text has one of all its words."""
    words = Words(texts)
    n = np.diff(words.bounds)
    sums = np.concatenate([np.zeros(1, np.uint64), words.key])
    start = np.flatnonzero(np.arange(len(words.key)) <= (words.bounds[1:] - np.minimum(n, WORDS))[words.text])
    key = np.zeros(len(start), dtype=np.uint64)
    for k in range(WORDS):
        at = np.minimum(start + k, len(words.key) - 1)
        key = mix(key * ODD + np.where(words.text[at] == words.text[start], sums[at + 1], np.uint64(0)) + np.uint64(k + 1))
    return key, words.text[start]


def by_occurrence(key: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Keys that also tell a shingle's first, second, ... occurrence in its text apart."""
    own = key ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own, kind="stable")
    new = np.append(True, own[order][1:] != own[order][:-1])[: len(order)]
    start = np.flatnonzero(new)
    turn = np.zeros(len(key), dtype=np.uint64)
    turn[order] = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return np.where(turn > 0, mix(key + turn * ODD), key)


def signatures(texts: list, k: int = BANDS * ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The earliest dart of each text at each of ``k`` coordinates, and which texts have any shingle."""
    key, text = shingles(texts)
    key = by_occurrence(key, text)
    count = np.bincount(text, minlength=len(texts))
    out = np.zeros((len(texts), k), dtype=np.uint64)
    todo, wanted = count > 0, k * (np.log(k) + 3)
    while todo.any():
        on = todo[text]
        dart, of = key[on], text[on]
        until = wanted / count[of]
        when = np.zeros(len(dart))
        slots, times, names = [], [], []
        while len(dart):
            dart = mix(dart + ODD)
            when = when - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            early = when < until
            dart, of, when, until = dart[early], of[early], when[early], until[early]
            name = mix(dart ^ ODD)
            slots.append(of * k + (name % np.uint64(k)).astype(np.int64))
            times.append(when)
            names.append(name)
        slot, time, name = np.concatenate(slots), np.concatenate(times), np.concatenate(names)
        first = np.full(out.size, np.inf)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        out.ravel()[slot[won]] = name[won]
        todo = todo & np.isinf(first.reshape(out.shape)).any(axis=1)  # a coordinate without a dart: throw longer
        wanted *= 2
    return out, count > 0


@F.pandas_udf(T.ArrayType(T.LongType()))
def band_keys(texts: pd.Series) -> pd.Series:
    """One key for each band of the signature; NULL for texts without words."""
    texts, out = texts.tolist(), []
    for part in slices(text_lengths(texts), 1_000_000):
        found, some = signatures(texts[part])
        found = found.reshape(len(found), BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), found.shape[:2])
        for r in range(ROWS):
            keys = mix(keys * ODD + found[:, :, r])
        out += [x if ok else None for x, ok in zip(keys.view(np.int64), some)]
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.DoubleType())
def similarity(one: pd.Series, two: pd.Series) -> pd.Series:
    """Weighted Jaccard similarity of the shingles of two texts."""
    one, two = one.tolist(), two.tolist()
    out = np.zeros(len(one))
    for part in slices(text_lengths(one) + text_lengths(two), 1_000_000):
        n = len(one[part])
        sides = []
        for texts in (one[part], two[part]):
            key, text = shingles(texts)
            sides.append((by_occurrence(key, text) ^ mix(text.astype(np.uint64) + np.uint64(1)), text))
        both = np.intersect1d(sides[0][0], sides[1][0], return_indices=True)[1]
        shared = np.bincount(sides[0][1][both], minlength=n)
        total = sum(np.bincount(text, minlength=n) for _, text in sides) - shared
        out[part] = shared / np.maximum(total, 1)
    return pd.Series(out)


def similar(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``least`` similar."""
    named = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    texts = keep(docs.join(named.hint("merge"), "doc_id"), "texts")  # ids have no size bound, so none are broadcast
    sides = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return keep(sides.where(similarity("text_a", "text_b") >= least).select("a", "b"), "similar")


def linking(ids: np.ndarray, group: np.ndarray, texts: list, least: float) -> list[tuple[int, int]]:
    """Links between texts of different groups, as few as join all groups that any pair of the texts links."""
    key, text = shingles(texts)
    key = by_occurrence(key, text)
    names, code, count = np.unique(key, return_inverse=True, return_counts=True)
    common = np.flatnonzero(count > 1)
    column = np.full(len(names), -1)
    column[common] = np.arange(len(common))
    column = column[code]
    total = np.bincount(text, minlength=len(texts))
    shared = np.zeros((len(texts), len(texts)), dtype=np.float32)
    for start in range(0, len(common), 4096):
        some = (column >= start) & (column < start + 4096)
        holds = np.zeros((len(texts), min(4096, len(common) - start)), dtype=np.float32)
        holds[text[some], column[some] - start] = 1
        shared += holds @ holds.T
    a, b = np.nonzero((shared >= least * (total[:, None] + total - shared) - 1e-4) & (shared > 0) & (group[:, None] < group))
    a, b = (x[np.unique(np.stack([group[a], group[b]]), axis=1, return_index=True)[1]] for x in (a, b))
    top = {g: g for g in group.tolist()}

    def find(g: int) -> int:
        while top[g] != g:
            top[g] = g = top[top[g]]
        return g

    links = []
    for x, y in zip(a.tolist(), b.tolist()):
        one, two = find(int(group[x])), find(int(group[y]))
        if one != two:
            top[max(one, two)] = min(one, two)
            links.append((int(ids[x]), int(ids[y])))
    return links


def between_groups(member: DataFrame, docs: DataFrame, least: float, block: int = 400, small: int = 50) -> DataFrame:
    """Links (a, b) between texts that share a band (key) but not yet a group.

    All pairs of a band are compared, inside tasks and by matrix products, so
    no pair becomes a row. Bands of more than ``block`` texts are dealt into
    parts and every two parts meet in a task; smaller bands share a task, about
    ``small`` texts in each.
    """
    mixed = keep(member.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
                 .where("low < high").select("key", F.ceil(F.col("n") / block).cast("int").alias("parts")), "mixed")
    member = keep(member.join(mixed, "key"), "members")
    bins = member.count() // small + 1
    texts = keep(docs.join(member.select(F.col("one").alias("doc_id")).distinct().hint("merge"), "doc_id").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("one"), "text"), "texts")
    own, other = F.pmod(F.xxhash64("one"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = (member.withColumn("bin", F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(bins))))
           .withColumn("own", own).withColumn("other", other)
           .select("one", "group", "bin", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("parts") > 1).alias("large")).distinct())

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(linking(part["one"].to_numpy(), part["group"].to_numpy(), part["text"].tolist(), least), columns=["a", "b"], dtype="int64")

    return keep(met.join(texts, "one").groupBy("bin", "i", "j", "large").applyInPandas(compare, "a long, b long"), "links")


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, group_id) for every document: which documents are copies of each other, directly or by a chain.

    Two texts are linked when the weighted Jaccard similarity of their
    shingles of five words is at least ``least``; a group is named by its
    smallest doc_id. Case and punctuation do not count. NULL texts and texts
    without letters or digits stay alone, unless the whole text is repeated
    exactly. Rows without doc_id are left out; rows that repeat a doc_id make
    one row.

    Exact copies are first reduced to one text. In every band, the texts that
    share its key are compared with one leader; where that leaves the texts of
    a band in several groups, all its pairs are compared, so no link that the
    bands show is lost.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    rows = keep(docs.select("doc_id", F.coalesce(F.md5("text"), F.concat(F.lit("null "), F.col("doc_id").cast("string"))).alias("digest"),
                            band_keys("text").alias("bands")), "signatures")
    texts = keep(rows.groupBy("digest").agg(F.min("doc_id").alias("one"), F.first("bands").alias("bands")), "distinct")
    bands = texts.select("one", F.posexplode("bands").alias("band", "key"))
    order = F.struct(F.xxhash64("one", F.col("band") % 4), "one")
    leaders = keep(bands.groupBy("key").agg(F.min_by("one", order).alias("leader"), F.count("*").alias("n")).where("n > 1").select("key", "leader"), "leaders")
    shared = keep(bands.join(leaders, "key").select("key", "leader", "one"), "bands")
    ordered = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    links = similar(keep(shared.where("leader <> one").select(*ordered("leader", "one")).distinct(), "pairs"), docs, least)
    groups = components(links)

    member = shared.join(groups.toDF("one", "group"), "one", "left").select("key", "one", F.coalesce("group", "one").alias("group"))
    more = between_groups(member, docs, least)
    groups = components(links.union(more)) if not more.isEmpty() else groups

    named = texts.select("digest", "one").join(groups.toDF("one", "group"), "one", "left").select("digest", F.coalesce("group", "one").alias("group_id"))
    return rows.select("doc_id", "digest").join(keep(named, "groups"), "digest").groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
