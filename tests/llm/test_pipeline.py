"""Stages of the corpus pipeline, on small tables built here."""

from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, source string, copies string"


def prose(seed, words=40):
    return " ".join(f"w{seed}x{i}" for i in range(words))


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(7, prose(1), "a", "x")] * 3 + [(5, prose(1).upper(), "b", "y"), (8, prose(2), "a", None), (8, prose(3), "a", None), (9, None, "a", None)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS).repartition(3), "")
    assert left.columns == ["doc_id", "text", "source", "copies"]
    assert Counter(map(tuple, left.collect())) == Counter(rows[3:])


def test_mixture_takes_repeated_rows_at_most_twice(spark):
    rows = [(1, prose(1), "a", "x")] * 6 + [(i, prose(i), s, "x") for i in range(2, 8) for s in "bc"]
    taken = Counter(map(tuple, corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS).repartition(3), "").collect()))
    held = Counter(rows)
    assert set(taken) <= set(held) and all(n <= 2 * held[r] for r, n in taken.items())
    by_source = Counter()
    for r, n in taken.items():
        by_source[r[2]] += n
    assert by_source == {"a": 12, "b": 5, "c": 10}


def test_rows_without_doc_id_pass_all_stages_on_the_way_to_sequences(spark):
    rows = [(None, prose(i), "a", None) for i in range(5)] + [(None, prose(0), "a", None), (2**60 + 1, prose(6), "a", None), (3, prose(7), "a", None), (None, prose(7), "a", None)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(map(tuple, left.collect())) == Counter(rows[:5] + rows[6:8])
    mixed = corpus_pipeline.mix_sources(spark, left, "")
    taken = Counter(map(tuple, mixed.collect()))
    assert set(taken) == set(rows[:5] + rows[6:8]) and sum(taken.values()) == 10
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert Counter(r["doc_id"] for r in packed) == Counter(r["doc_id"] for r in mixed.collect())


def test_sequences_hold_the_text_of_every_document_once(spark):
    long = prose(9, 20_000)
    rows = [(1, prose(1, 600), "a", "x")] * 2 + [(None, "  no\tid ", "a", "x"), (3, long, "b", None), (4, None, "a", "x"), (5, " \n ", "a", "x"), (6, "é", None, "x")]
    found = corpus_pipeline.pack_sequences(spark, spark.createDataFrame(rows, DOCS).repartition(3), "").collect()
    words = Counter(w for r in rows for w in (r[1] or "").split())
    assert Counter(w for r in found for w in r.text.split()) == words and all(len(r.text.split()) == r.tokens for r in found)
    sequences = {}
    for r in sorted(found, key=lambda r: r.position):
        assert r.position == sum(p.tokens for p in sequences.setdefault((r.sequence_id, r.capacity), []))
        sequences[r.sequence_id, r.capacity].append(r)
    assert all(sum(p.tokens for p in pieces) <= capacity <= 8192 for (_, capacity), pieces in sequences.items())
    assert Counter(r.doc_id for r in found) == {1: 2, None: 1, 3: 3, 6: 1}
    assert sum((r.text.split() for r in sorted(found, key=lambda r: r.start) if r.doc_id == 3), []) == long.split()


def labelled(tmp_path, spark, docs, labels):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return spark.read.parquet(f"{tmp_path}/documents.parquet")


def test_filters_keep_clean_rows_whatever_their_columns(spark, tmp_path):
    # Made-up texts: insults are one invented word, unusable texts one repeated letter.
    clean, toxic, junk = ([(k + i, t, "a", "x") for i in range(60)] for k, t in ((0, None), (100, "you zorgo zorgo"), (200, "q q q q q q q q")))
    clean = [(i, prose(i % 7, 12), s, c) for i, _, s, c in clean]
    docs = spark.createDataFrame(clean + toxic + junk + [clean[3]] * 3 + [(None, clean[4][1], None, None), (999, None, "a", "x")], DOCS)
    docs = docs.withColumnsRenamed({"source": "rating", "copies": "score"})
    docs = labelled(tmp_path, spark, docs, [(r[0], int(r[0] < 200), int(100 <= r[0] < 200)) for r in clean + toxic + junk])
    left = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[3] == 4 and ids[None] == 1 and ids[999] == 1 and sum(ids[r[0]] for r in clean) == 63 and not any(ids[r[0]] for r in toxic)
    left = corpus_pipeline.drop_unusable(spark, docs, str(tmp_path))
    ids = Counter(r.doc_id for r in left.collect())
    assert left.columns == docs.columns and ids[3] == 4 and ids[None] == 1 and not ids[999] and not any(ids[r[0]] for r in junk)


def test_no_documents_give_no_sequences(spark, tmp_path):
    labelled(tmp_path, spark, spark.createDataFrame([], DOCS), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
