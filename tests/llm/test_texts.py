"""Language, toxicity, quality and near copies, on small texts built here."""

import itertools
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from martlake.llm import langid, near_copies, quality, toxicity
from martlake.llm.components import components
from martlake.llm.sampling import labelled_rows

TEXT = "doc_id long, text string, lang string, extra string"


def babble(syllables, words, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(words))


def brute_phrases(text, sample):
    """Greedy longest phrases of ``text`` that occur in ``sample``; an unknown letter is a phrase."""
    count, i = 0, 0
    while i < len(text):
        j = i + 1
        while j < len(text) and text[i:j + 1] in sample:
            j += 1
        count, i = count + 1, j
    return count


def test_phrases_are_the_longest_matches():
    sample = babble(["ba", "no", "ti", "re"], 80, 1)
    parser = langid.CrossParser({"xx": sample})
    texts = [babble(["ba", "no", "ti", "ze"], 30, s) for s in range(20)] + ["b", "zzz"]
    assert parser.phrases(texts)[0][:, 0].tolist() == [brute_phrases(t, sample) for t in texts]


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": ["ba", "no", "ti"], "bb": ["kel", "om", "ur"]}
    rows = [(i, babble(kinds[k], 60, i), k, None) for i, k in enumerate(["aa", "bb"] * 12)]
    parser = langid.train(spark.createDataFrame(rows, TEXT))
    odd = [(100 + i, babble(kinds[k], 12, 100 + i), None, k) for i, k in enumerate(["aa", "bb"] * 10)]
    odd += [(200, None, None, "und"), (201, "", None, "und"), (202, "123 !?", None, "und"), (203, babble(kinds["aa"], 9000, 3), "bb", "aa")]
    found = langid.identify(spark.createDataFrame(odd, TEXT), parser).collect()
    assert len(found) == len(odd)
    assert all(r["language"]["lang"] == r["extra"] and 0 <= r["language"]["score"] <= 1 for r in found)


def test_letters_and_signs_beyond_the_basic_plane():
    gothic = "".join(chr(0x10330 + i % 20) for i in range(60))
    parser = langid.CrossParser({"aa": babble(["ba", "no"], 60, 1), "got": gothic})
    found = parser.identify(["\U0001F600\U0001F680 \U0001F600", gothic[7:30], "\U0001F600 " + babble(["ba", "no"], 9, 2), "\U00020000"])
    assert found["lang"][:3].tolist() == ["und", "got", "aa"] and found["score"][0] == 0 and found["lang"][3] != "und"


def test_no_labelled_language(spark):
    docs = spark.createDataFrame([(1, "some words", None, None)], TEXT)
    assert langid.identify(docs, langid.train(docs)).first()["language"]["lang"] == "und"


def test_large_alphabets_stay_small():
    # made-up text over 5,000 different letters; a row of all letters for each state would take a gigabyte
    r = random.Random(2)
    text = "".join(chr(0x4E00 + int(5000 * r.random() ** 3)) for _ in range(24_000))
    parser = langid.CrossParser({"wide": text, "aa": babble(["ba", "no"], 60, 1)})
    assert parser.ways.owner.nbytes + parser.ways.to.nbytes < 4_000_000
    phrases, letters = parser.phrases([text[700:900], "bano"])
    assert phrases[0].tolist() == [200, 1] and letters.tolist() == [200, 4]


def test_gradients_match_differences():
    net = toxicity.Network(5, 4, 3)
    r = np.random.default_rng(0)
    net.w = {k: w.astype(np.float64) + r.normal(size=w.shape) * 0.1 for k, w in net.w.items() if k not in ("word", "gram")}
    x = np.concatenate([r.normal(size=(6, toxicity.SIZE)), np.zeros((1, toxicity.SIZE))])
    at, label = r.integers(-1, 6, size=(8, 5)), r.integers(0, 2, 8).astype(float)
    at[:, 0] = 1
    loss = lambda: float(np.mean(np.logaddexp(0, net.read(x, at)[0]) - label * net.read(x, at)[0]))
    g, by_word = net.gradients(x, at, label)
    for name in g:
        spot = tuple(r.integers(0, n) for n in net.w[name].shape)
        before = net.w[name][spot]
        net.w[name][spot] = before + 1e-2
        up = loss()
        net.w[name][spot] = before - 1e-2
        down = loss()
        net.w[name][spot] = before
        assert g[name][spot] == pytest.approx((up - down) / 2e-2, abs=2e-4), name


def test_toxicity_of_held_out_texts(spark):
    # made-up insult "vorkly" hidden in made-up prose
    def text(seed, bad):
        words = babble(["ba", "no", "ti", "re", "lu"], 70, seed).split()
        if bad:
            words[seed % 60] = "vorkly"
        return " ".join(words)
    net = toxicity.fit([text(i, i % 2) for i in range(160)], np.arange(160) % 2, rounds=2, batches=60)
    rows = [(i, text(i, i % 2), None, str(i % 2)) for i in range(1000, 1060)]
    rows += [(1, None, None, "0"), (2, "", None, "0"), (3, babble(["ba", "no", "ti"], 5000, 9) + " vorkly", None, "1")]
    found = toxicity.score(spark.createDataFrame(rows, TEXT), net, into="extra2").collect()
    assert sum((r["extra2"] >= 0.3) == (r["extra"] == "1") for r in found) >= 0.95 * len(rows)
    assert all(r["extra2"] == 0 for r in found if not r["text"])


def test_toxicity_with_one_label():
    assert toxicity.fit(["some words"], np.array([0])).scores(["other words"])[0] < 0.01
    assert toxicity.fit([], np.array([])).scores(["other words", None])[1] == 0


def test_quality_orders_grades(spark):
    def text(seed, grade):
        words = babble(["ba", "no", "ti", "re"], 60, seed).split()
        return " ".join([words[k // 9 * 9] for k in range(60)] if grade == 0 else [w + "!" * (k % 3 == 0) for k, w in enumerate(words)] if grade == 1 else words)
    model = quality.fit([text(i, i % 3) for i in range(150)], np.arange(150) % 3)
    assert np.all(np.diff(model.thresholds) > 0)
    rows = [(i, text(i, i % 3), None, str(i % 3)) for i in range(300, 360)] + [(1, None, None, "0"), (2, "  ", None, "0")]
    found = quality.rate(spark.createDataFrame(rows, TEXT), model).collect()
    assert sum(round(r["rating"]["expected_grade"]) == int(r["extra"]) for r in found) >= 0.9 * len(rows)
    assert quality.fit(["a", "b"], np.array([1, 1])).rate(["c"])["expected_grade"][0] == 1


def jaccard(a, b):
    count = lambda t: Counter(tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4)))
    x, y = count(a), count(b)
    return sum((x & y).values()) / sum((x | y).values())


def edited(text, edits, seed):
    words, r = text.split(), random.Random(seed)
    for i in r.sample(range(len(words)), edits):
        words[i] = f"new{r.randint(0, 10**6)}"
    return " ".join(words)


def test_similarity_is_exact_and_signatures_estimate_it():
    one = [babble(["ba", "no", "ti", "re"], 100, s) for s in range(60)] + ["a a a a a a a a a a"]
    two = [edited(t, s % 9, s) for s, t in enumerate(one[:-1])] + ["a a a a a a a a"]
    exact = [jaccard(a, b) for a, b in zip(one, two)]
    assert near_copies.similarity.func(pd.Series(one), pd.Series(two)).tolist() == pytest.approx(exact)
    agree = (near_copies.signatures(one)[0] == near_copies.signatures(two)[0]).mean(axis=1)
    assert np.abs(agree - exact).mean() < 0.05


def test_groups_equal_those_of_all_pairs(spark):
    base = [babble(["ba", "no", "ti", "re", "lu"], 120, s) for s in range(6)]
    texts = [edited(b, (k * 2) % 9, 31 * n + k) for n, b in enumerate(base) for k in range(14)]
    texts += [texts[0], texts[0].upper() + "!", None, None, "", "", "??", "two words", "Two, words."]
    rows = [(i, t, None, "x") for i, t in enumerate(texts)] + [(None, "lost", None, None), (3, texts[3], None, "again")]
    group = {i: i for i in range(len(texts))}
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = texts[i], texts[j]
        plain = lambda t: "".join(c if c.isalnum() else " " for c in t.lower())
        if a is not None and b is not None and (a == b or plain(a).split() and plain(b).split() and jaccard(plain(a), plain(b)) >= 0.8):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == group


def test_linking_joins_all_linked_groups():
    base = babble(["ba", "no", "ti", "re"], 100, 5)
    texts = [edited(base, 1, s) for s in range(5)] + [babble(["ke", "lo"], 100, 6)]
    links = near_copies.linking(np.arange(6), np.arange(6), texts, 0.8)
    assert len(links) == 4 and {x for link in links for x in link} == {0, 1, 2, 3, 4}


def test_components(spark):
    links = [(5, 4), (4, 3), (3, 9), (1, 2), (2, 2), (7, 7), (10, 11), (11, 12), (12, 13), (13, 14), (14, 1)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {5: 3, 4: 3, 3: 3, 9: 3, **dict.fromkeys([1, 2, 10, 11, 12, 13, 14], 1)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], TEXT)
    assert near_copies.near_copies(docs).count() == 0


def test_labelled_texts_draw_from_usable_rows_only(spark):
    docs = [(i, f"text {i}", "a", "") for i in range(300)] + [(i, "long " * 9, "b", "") for i in range(300, 400)] + [(i, None, "b", "") for i in range(400, 500)]
    docs += [(500, "short", "b", "")] * 40 + [(501, "two", "b", ""), (501, "texts", "b", ""), (None, "no id", "b", ""), (502, "", "b", ""), (503, "no label", None, "")]
    docs = spark.createDataFrame(docs, TEXT)
    drawn = lambda docs, labels, label: labelled_rows(docs, labels, label, 32, max_chars=20).toPandas().sort_values("doc_id")
    rows = drawn(docs, None, "lang")
    assert 16 <= (rows["lang"] == "a").sum() <= 48
    assert rows[rows["lang"] == "b"][["doc_id", "text"]].values.tolist() == [[500, "short"], [501, "texts"], [502, ""]]
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, 1), (2, 1), (9999, 1), (300, 1), (3, None), (None, 1)], "doc_id long, toxic int")
    assert drawn(docs, labels, "toxic").values.tolist() == [[1, "text 1", 0], [2, "text 2", 1]]
    assert drawn(docs.limit(0), labels, "toxic").empty
