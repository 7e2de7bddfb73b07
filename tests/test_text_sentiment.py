import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from martlake.functions.text import REMOVED_PUNCTUATION, clean_text_ascii, clean_text_unicode
from martlake.operators import cleaning
from martlake.operators import sentiment as s
from martlake.plans import sentiment as job
from martlake.sources.lake import Lake
from martlake.sources.tables import read_source
from tests.conftest import data_dirs, plan_text, sf

EXAMPLE = "<b>Não</b> gostei, 10/10! http://a.b"


# Made-up reviews, and what each cleaner makes of them, worked out by hand.
CLEANED = [
    (EXAMPLE, "no gostei, 1010", "não gostei, 1010"),
    (None, "", ""),
    ("", "", ""),
    ("ÓTIMO produto!!! (recomendo)", "timo produto recomendo", "ótimo produto recomendo"),
    ("Chegou  tarde\r\nMesmo", "chegou  tarde\r\nmesmo", "chegou tarde mesmo"),
    ("  bom \U0001F600 \U0001F44D ", "bom", "bom"),
    ("veja https://loja.example/x?y=1 aqui", "veja  aqui", "veja aqui"),
    ("中文 ok", "ok", "ok"),
    ("5 < 6 > 4", "5  4", "5 4"),
]


def test_cleaners_on_hand_worked_reviews(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CLEANED], "t string")
    got = df.select("t", clean_text_ascii("t").alias("a"), clean_text_unicode("t").alias("u")).collect()
    assert [tuple(r) for r in got] == CLEANED


@pytest.mark.parametrize("folder", data_dirs())
def test_cleaned_reviews_hold_nothing_removed(spark, folder):
    rows = read_source(spark, folder, "order_reviews").select(
        clean_text_ascii("review_comment_message").alias("a"),
        clean_text_unicode("review_comment_message").alias("u")).collect()
    assert all(r.a.isascii() and r.a == r.a.strip().lower() and not set(r.a) & set(REMOVED_PUNCTUATION) for r in rows)
    assert all(r.u == " ".join(r.u.split()) and not set(r.u) & set(REMOVED_PUNCTUATION) for r in rows)


def test_cleaning_stays_in_the_jvm(spark):
    df = s.sentiment_labels(cleaning.clean_reviews(read_source(spark, sf(), "order_reviews")))
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_lemmatize_keeps_order_and_unknown_words(spark):
    cleaned = spark.createDataFrame([("r1", "o1", "produtos chegou veio bem"), ("r1", "o1", ""),
                                     ("r2", "o2", "caixas  gostei")],
                                    "review_id string, order_id string, cleaned_comment string")
    lemmas = spark.createDataFrame([("produtos", "produto"), ("chegou", "chegar"),
                                    ("veio", "vir"), ("gostei", "gostar"), ("caixas", "caixa")],
                                   "form string, lemma string")
    got = sorted(r.lemmatized for r in s.text_lemmatize(cleaned, lemmas).collect())
    assert got == ["", "caixa  gostar", "produto chegar vir bem"]


def test_tokenize_and_hashing_counts(spark):
    labels = spark.createDataFrame([(5, "a", " a  b\t", "positive"), (1, "b", "", "negative")],
                                   "score int, comment string, cleaned_comment string, "
                                   "label_str string")
    words = {r.cleaned_comment: r.words for r in s.text_tokenize(labels).collect()}
    assert words[" a  b\t"] == ["", "a", "", "b"] and words[""] == [""]
    tf = s.text_hashing_tf(s.text_tokenize(labels)).collect()
    for r in tf:
        assert sum(r.counts) == len(words[r.cleaned_comment])
        assert r.indices == sorted(r.indices)
    idf = s.text_tfidf(s.text_tokenize(labels)).collect()
    assert [r.indices for r in idf] == [r.indices for r in tf]


def test_split_is_repeatable_and_partition_free(spark):
    reviews = cleaning.clean_reviews(read_source(spark, sf(), "order_reviews"))
    a = {r.side: r.rows for r in s.train_test_split(reviews).collect()}
    b = {r.side: r.rows for r in s.train_test_split(reviews.repartition(3)).collect()}
    n = s.sentiment_labels(reviews).count()
    assert a == b and a["train"] + a["test"] == n
    assert abs(a["train"] - 0.8 * n) <= 4 * (0.16 * n) ** 0.5 + 1


def test_equal_comments_are_split_independently(spark):
    reviews = spark.range(5000).selectExpr("cast(id as string) review_id", "5 review_score", "'muito bom' review_comment_message")
    train = s.with_split_side(reviews).filter("side = 'train'").count()
    assert abs(train - 4000) <= 4 * (0.16 * 5000) ** 0.5


def test_training_run_beats_majority_and_reloads(spark, scratch_dir):
    lake = Lake(spark, f"{scratch_dir}/sentiment_lake")
    reviews = cleaning.clean_reviews(read_source(spark, sf(), "order_reviews"))
    model, evaluation, train_preds = job.train_and_record(lake, reviews)
    row = evaluation.first()
    split = s.with_split_side(reviews)
    test = split.filter("side = 'test'")
    majority = test.groupBy("label_str").count().agg(F.max("count")).first()[0] / test.count()
    assert row.accuracy >= majority - 0.02
    assert (row.num_features, row.max_iter, row.reg_param, row.seed) == (1000, 10, 0.001, 42)
    again = PipelineModel.load(job.latest_model_path(lake))
    a = s.sentiment_predict(model, read_source(spark, sf(), "order_reviews"))
    b = s.sentiment_predict(again, read_source(spark, sf(), "order_reviews"))
    assert a.exceptAll(b).count() == 0
    assert a.filter("max_proba < 0.5 OR max_proba > 1").count() == 0


def test_lemmatize_keeps_repeated_and_null_rows(spark):
    cleaned = spark.createDataFrame([("r1", "o1", "veio"), ("r1", "o1", "veio"), ("r3", "o3", None)],
                                    "review_id string, order_id string, cleaned_comment string")
    lemmas = spark.createDataFrame([("veio", "vir")], "form string, lemma string")
    got = sorted((r.review_id, r.lemmatized) for r in s.text_lemmatize(cleaned, lemmas).collect())
    assert got == [("r1", "vir"), ("r1", "vir"), ("r3", "")]


def test_hashed_words_by_hand(spark):
    rows = spark.createDataFrame([(5, "a a b", ["a", "a", "b"]), (1, "a", ["a"])],
                                 "score int, cleaned_comment string, words array<string>")
    counts = {r.cleaned_comment: dict(zip(r.indices, r.counts)) for r in s.text_hashing_tf(rows).collect()}
    weights = {r.cleaned_comment: dict(zip(r.indices, r.weights)) for r in s.text_tfidf(rows).collect()}
    (a,) = counts["a"]
    (b,) = set(counts["a a b"]) - {a}
    assert counts == {"a a b": {a: 2.0, b: 1.0}, "a": {a: 1.0}}
    assert weights["a"] == {a: 0.0} and weights["a a b"] == {a: 0.0, b: pytest.approx(math.log(3 / 2))}
