"""Digest trees and proofs, compared with a plain tree over small tables built here."""

import hashlib
import zlib

import pytest

from martlake.llm import manifest, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars int, path string"


def h(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text=None):
    values = [row[0], row[3], row[2], row[4], row[1] if text is None else text]
    return h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(leaves):
    """The root, and of each leaf the digests before and after it on every level."""
    paths, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for i, k in enumerate(at):
            run = level[k // 16 * 16:][:16]
            paths[i].append((run[:k % 16], run[k % 16 + 1:]))
            at[i] = k // 16
        level = [h(level[k:k + 16]) for k in range(0, len(level), 16)]
    return level[0], paths


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r))):
        groups.setdefault(r[3], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([plain_leaf(r) for r in groups[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    found = []
    for s, up in zip(names, above):
        for r, path in zip(groups[s], trees[s][1]):
            siblings = "".join("".join(a) + "".join(b) for a, b in path + up)
            found.append((r[0], plain_leaf(r), trees[s][0], root, h([siblings])))
    return sorted(found, key=repr)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, "b": 17, None: 1}, {"a": 700, "é": 257, "Z": 256, "": 3}, {f"s{i}": 2 for i in range(40)}])
def test_proofs_equal_those_of_a_plain_tree(spark, tmp_path, sizes):
    rows = [(i * 7 + len(s or ""), f"Text {i} É" if i % 3 else None, "en", s, i, "extra") for s, n in sizes.items() for i in range(n)]
    spark.createDataFrame(rows, DOCS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in got), key=repr) == expected(rows)
    text = {plain_leaf(r): r[1] for r in rows}
    for r in got:
        changed = text[r.leaf] is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0
        assert r.verified == (r.folded_root == r.root) == (not changed)


def test_repeated_rows_and_missing_keys(spark):
    rows = [(1, "x", "en", "a", 1, "")] * 40 + [(1, "y", "en", "a", 1, ""), (None, None, None, None, None, ""), (None, "", None, "a", 0, "")]
    docs = spark.createDataFrame(rows, DOCS)
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    got = manifest.manifest(docs.repartition(3), "source", "doc_id", columns).withColumn("proof", manifest.proof_digest())
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in got.collect()), key=repr) == expected(rows)
    assert got.where(manifest.folded(got.leaf) != got.root).isEmpty()
    assert manifest.manifest(docs.limit(0), "source", "doc_id", columns).isEmpty()
