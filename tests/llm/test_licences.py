"""Licence templates, compared with regular expressions over small texts built here."""

import random
import re

import pytest

from martlake.llm import licences, queries
from martlake.llm.texts import Words


def as_pattern(template):
    """The template as a regular expression over words that each end in a space."""
    parts = re.findall(r"<<(.*?)>>|([a-z]+)", template)
    return "".join("(?:" if m == "beginOptional" else ")?" if m == "endOptional" else rf"(?:\w+ ){{0,{m[9:]}}}" if m else w + " " for m, w in parts)


@pytest.mark.parametrize("template", ["a b", "a <<beginOptional>>b<<endOptional>> c", "a <<var;most=2>> b c", "<<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c",
                                      "a <<var;most=1>> <<beginOptional>>b a<<endOptional>> c", "<<var;most=1>> b", "a <<var;most=3>>"])
def test_places_equal_those_of_a_regular_expression(template):
    r = random.Random(template)
    texts = ["".join(r.choices(["a ", "b ", "c ", "d "], k=r.randint(0, 12))) for _ in range(300)] + [None, ""]
    words = Words(texts, ascii=True)
    found = {}
    for first, end in zip(*licences.Automaton.of(template).find(words)):
        t = words.text[first]
        assert re.fullmatch(as_pattern(template), "".join(texts[t].split(" ")[k] + " " for k in range(first - words.bounds[t], end - words.bounds[t])))
        found.setdefault(int(t), set()).add(int(end - words.bounds[t]))
    for t, text in enumerate(texts):
        tokens = (text or "").split()
        ends = {e for e in range(len(tokens) + 1) for s in range(e) if re.fullmatch(as_pattern(template), "".join(w + " " for w in tokens[s:e]))}
        assert found.get(t, set()) == ends


@pytest.mark.parametrize("template", ["<<beginOptional>>a", "a<<endOptional>>", "<<var;x>>"])
def test_broken_markup(template):
    with pytest.raises(ValueError):
        licences.Automaton.of(template)


def test_licences_of_documents(spark, tmp_path):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
           "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\n"
           "copies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:")
    words = len(re.findall(r"\w+", mit))
    rows = [(1, "Licensed under CC-BY-NC 4.0.", (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 3 / 7)), (2, mit.upper(), (words, 0, None, None, "", "mit", 1.0)),
            (3, mit.replace("free of", "at no"), (words, 0, None, None, "", "", 0.0)), (4, None, (0, 0, None, None, "", "", 0.0)), (5, "", (0, 0, None, None, "", "", 0.0)),
            (6, "MIT License mit\nlicense, not the éMIT License", (8, 2, 0, 2, "mit", "mit", 0.5)), (7, "x " * 50_000 + "apache license version 2.0 GNU General Public License", None),
            (8, "MIT", (1, 0, None, None, "", "", 0.0)), (9, "License", (1, 0, None, None, "", "", 0.0))]
    spark.createDataFrame([(i, t, "en", "x") for i, t, _ in rows], "doc_id long, text string, licences string, places string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.document_licences(spark, str(tmp_path)).collect()}
    assert found.pop(7)[:6] == (50_009, 2, 50_000, 50_005, "apache,gpl", "apache,apache-2.0,gpl")
    assert found == {i: e for i, _, e in rows if e}
