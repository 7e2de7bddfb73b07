"""Review text cleaning, lemmatising, TF-IDF features and the sentiment classifier.

Cleaning is native Spark expressions (:mod:`martlake.functions.text`); no
Python UDF sits in the path. Features and the classifier are Spark ML stages:
Tokenizer → HashingTF (1,000 buckets) → IDF → logistic regression, with the
string label indexed by falling frequency. The fitted pipeline is saved and
reloaded for batch and streaming scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.text import clean_text_ascii, clean_text_unicode

NUM_FEATURES = 1000
MAX_ITER = 10
REG_PARAM = 0.001
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42


def text_clean_ascii(reviews: DataFrame) -> DataFrame:
    """review_id, order_id and the training-cleaned message of every review row."""
    return reviews.select("review_id", "order_id",
                          clean_text_ascii("review_comment_message").alias("cleaned_comment"))


def text_clean_unicode(reviews: DataFrame) -> DataFrame:
    """review_id, order_id and the scoring-cleaned message (accents kept) of every review row."""
    return reviews.select("review_id", "order_id",
                          clean_text_unicode("review_comment_message").alias("cleaned_comment"))


def text_lemmatize(cleaned: DataFrame, lemmas: DataFrame, text_col: str = "cleaned_comment",
                   keys: tuple[str, ...] = ("review_id", "order_id")) -> DataFrame:
    """Replace each space-separated word by its lemma (exact form match), keeping unknown words.

    Words are exploded with their position, left-joined to the (form, lemma)
    table and regrouped per input row in position order. Rows are tagged with
    an id first (stable under recomputation, since it derives from the input
    partition and position), so repeated rows stay separate. The join is on
    the word, whose distribution is heavy-tailed; the lemma table is one row
    per form, and adaptive execution broadcasts it when it is small or splits
    hot word partitions when it is not. Regrouping is per row, so a group is
    at most one message long.
    """
    tagged = cleaned.select(*keys, F.col(text_col).alias("_text")).withColumn(
        "_row", F.monotonically_increasing_id())
    words = tagged.select("_row", *keys, F.posexplode_outer(F.split(F.col("_text"), " ", -1))
                          .alias("_pos", "_word"))
    lem = lemmas.select(F.col("form").alias("_word"), F.col("lemma").alias("_lemma"))
    mapped = words.join(lem, "_word", "left").select(
        "_row", *keys, "_pos", F.coalesce("_lemma", "_word").alias("_out"))
    return (mapped.groupBy("_row", *keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_out"))),
                                 lambda s: s["_out"]), " ").alias("lemmatized"))
        .select(*keys, "lemmatized"))


def sentiment_label(score: Column) -> Column:
    """'negative' for scores up to 3, 'positive' from 4."""
    return F.when(score <= 3, "negative").when(score >= 4, "positive")


def sentiment_labels(reviews: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """score, comment, cleaned comment and label of every cleaned review, and the columns ``keep``."""
    kept = reviews.filter(F.col("review_score").isNotNull()
                          & F.col("review_comment_message").isNotNull())
    return kept.select(F.col("review_score").alias("score"),
                       F.col("review_comment_message").alias("comment"),
                       clean_text_ascii("review_comment_message").alias("cleaned_comment"),
                       sentiment_label(F.col("review_score")).alias("label_str"), *keep)


def with_split_side(reviews: DataFrame, fraction: float = TRAIN_FRACTION,
                    seed: int = SPLIT_SEED) -> DataFrame:
    """The labelled reviews with ``side`` ('train' with probability ``fraction``, else 'test').

    The draw is a hash of the seed and all columns of the cleaned review, so
    reviews with equal comments are drawn independently, while partitioning,
    order and reruns do not matter.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), *reviews.columns), F.lit(1 << 53)) / float(1 << 53)
    side = F.when(u < fraction, "train").otherwise("test")
    return sentiment_labels(reviews.withColumn("side", side), keep=("side",))


def train_test_split(reviews: DataFrame, fraction: float = TRAIN_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Rows per side of the split."""
    return with_split_side(reviews, fraction, seed).groupBy("side").agg(
        F.count(F.lit(1)).alias("rows"))


def text_tokenize(labels: DataFrame) -> DataFrame:
    """Lower-cased words split at every single whitespace character (Spark ML Tokenizer)."""
    tok = Tokenizer(inputCol="cleaned_comment", outputCol="words")
    return tok.transform(labels).select("score", "cleaned_comment", "words")


def _nonzero_entries(df: DataFrame, keep: list[str], count_vec: str,
                     weight_vec: str | None = None) -> DataFrame:
    """Non-zero buckets of a hashed count vector as ascending index / value arrays.

    Hashed vectors are stored sparsely, so their parts are taken as they are.
    """
    counts, weights = F.unwrap_udt(count_vec), F.unwrap_udt(weight_vec or count_vec)
    return df.select(*keep, counts["indices"].alias("indices"),
                     weights["values"].alias("weights" if weight_vec else "counts"))


def text_hashing_tf(tokenized: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Word counts in ``num_features`` hashed buckets (MurmurHash3, seed 42), as index/count arrays."""
    tf = HashingTF(inputCol="words", outputCol="_tf", numFeatures=num_features)
    return _nonzero_entries(tf.transform(tokenized), ["score", "cleaned_comment"], "_tf")


def text_tfidf(tokenized: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """Hashed counts weighted by ln((N + 1)/(df + 1)), document frequencies over all rows."""
    tf = HashingTF(inputCol="words", outputCol="_tf", numFeatures=num_features)
    counted = tf.transform(tokenized)
    weighted = IDF(inputCol="_tf", outputCol="_w").fit(counted).transform(counted)
    return _nonzero_entries(weighted, ["score", "cleaned_comment"], "_tf", "_w")


def label_index(labels: DataFrame) -> DataFrame:
    """label_str, its row count and its index (0 = most frequent; ties alphabetical)."""
    model = StringIndexer(inputCol="label_str", outputCol="label",
                          stringOrderType="frequencyDesc").fit(labels)
    order = F.create_map(*[x for i, lbl in enumerate(model.labels)
                           for x in (F.lit(lbl), F.lit(float(i)))])
    return (labels.groupBy("label_str").agg(F.count(F.lit(1)).alias("count"))
            .select("label_str", "count", order[F.col("label_str")].alias("label")))


def sentiment_pipeline(num_features: int = NUM_FEATURES, max_iter: int = MAX_ITER,
                       reg_param: float = REG_PARAM) -> Pipeline:
    return Pipeline(stages=[
        Tokenizer(inputCol="cleaned_comment", outputCol="words"),
        HashingTF(inputCol="words", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="features"),
        StringIndexer(inputCol="label_str", outputCol="label", stringOrderType="frequencyDesc"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                           regParam=reg_param),
    ])


def model_labels(model: PipelineModel) -> list[str]:
    return list(model.stages[3].labels)


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the model; adds ``predicted`` (label text) and ``max_proba``."""
    labels = F.array(*[F.lit(x) for x in model_labels(model)])
    out = model.transform(df)
    return out.withColumns({
        "predicted": F.element_at(labels, F.col("prediction").cast("int") + 1),
        "max_proba": F.array_max(vector_to_array(F.col("probability"))),
    })


def training_predictions(model: PipelineModel, train: DataFrame) -> DataFrame:
    """score, label_str, predicted label and its probability for each training row."""
    return scored(model, train).select("score", "label_str",
                                       F.col("predicted").alias("prediction"),
                                       F.col("max_proba").alias("probability"))


def sentiment_train(train: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline on the training rows; return it and the training-row predictions."""
    model = sentiment_pipeline().fit(train)
    return model, training_predictions(model, train)


def sentiment_evaluate(model: PipelineModel, split: DataFrame) -> DataFrame:
    """One row: side sizes, test accuracy and the fitting parameters."""
    sizes = split.agg(F.count_if(F.col("side") == "train").alias("train_rows"),
                      F.count_if(F.col("side") == "test").alias("test_rows"))
    test = scored(model, split.filter(F.col("side") == "test"))
    acc = test.select(F.avg((F.col("predicted") == F.col("label_str")).cast("double"))).scalar()
    return sizes.select(
        "train_rows", "test_rows", acc.alias("accuracy"),
        F.lit(NUM_FEATURES).alias("num_features"), F.lit(MAX_ITER).alias("max_iter"),
        F.lit(REG_PARAM).alias("reg_param"),
        F.lit(f"{TRAIN_FRACTION}/{round(1 - TRAIN_FRACTION, 6)}").alias("split"),
        F.lit(SPLIT_SEED).alias("seed"))


def sentiment_predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted class and its probability for every review with a message."""
    msgs = reviews.filter(F.col("review_comment_message").isNotNull()).select(
        "review_id", "order_id", clean_text_ascii("review_comment_message").alias("cleaned_comment"))
    return scored(model, msgs).select("review_id", "order_id",
                                      F.col("predicted").alias("prediction"), "max_proba")
