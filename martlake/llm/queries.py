"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import archives, cap_filters, langid, licences, manifest, mixing, near_copies, neighbours, packing, quality, toxicity, urls, whitening
from martlake.session import keep, new_folder


def fold(parts: int, held: int) -> Column:
    """Whether a document belongs to the part held out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held, F.lit(False))


def grades(labels: DataFrame) -> DataFrame:
    """Ratings from 0 to 2: unusable text, usable text with insults, clean text; NULL where a label that decides is missing."""
    usable, toxic = F.col("quality") == 1, F.col("toxic") == 1
    return labels.select("doc_id", F.when(~usable, 0).when(usable & toxic, 1).when(usable & ~toxic, 2).alias("grade"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    parser = langid.train(docs.where(~fold(3, 1)))
    return langid.identify(docs.select("doc_id", "text"), parser).select(
        "doc_id", fold(3, 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    net = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~fold(4, 2)))
    return toxicity.score(docs.select("doc_id", "text"), net).select(
        "doc_id", fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is worth keeping."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = quality.train(docs, grades(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return quality.rate(docs.select("doc_id", "text"), model).select(
        "doc_id", "rating.expected_grade", "rating.above_lowest", (F.col("rating.above_lowest") >= 0.5).alias("kept"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies of every document; the smallest doc_id of a group is kept."""
    groups = near_copies.near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of 150% of all words, in weights 3, 1, 2 by source, takes of every document."""
    taken = mixing.mix(spark.read.parquet(f"{sf_dir}/documents.parquet"), weights=(3, 1, 2), budget=1.5)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed, by their number of words, into sequences of 512 to 8192."""
    return packing.pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), mixing.words(F.col("text")))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links between embeddings of cosine 0.9 or more, and one embedding to keep of each linked group."""
    found = cap_filters.linked(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its likeness to allowed and blocked URLs."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return urls.judge(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload length, digest and record type of every page, as read back from freshly written archives."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    written = archives.write(pages, new_folder(spark, "warc"), date="2024-01-01T00:00:00Z")
    return archives.read(written).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest entry of every document, and whether its proof still holds after a fifth of the texts were put in lower case."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    names = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.leaf({n: F.col(n) for n in names} | {"text": lowered}))
    proven = manifest.manifest(docs, "source", "doc_id", names, {"changed": changed})
    folded = manifest.folded(F.coalesce("changed", "leaf"))
    return (proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest().alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to eight whitened coordinates of every embedding, and how far their covariance is from the identity."""
    rows = whitening.usable(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    rows = keep(rows.select("vec_id", whitening.on_grid(F.col("embedding")).alias("x")), "grid")
    model = whitening.fit(rows, "x")
    white = keep(whitening.whiten(rows, "x", model).drop("x"), "whitened")
    found = whitening.covariance(white, "whitened")[2]
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("i")].alias("explained"), F.lit(float(np.abs(found - np.eye(len(found))).max(initial=0))).alias("identity_error"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes, and the share of its words that do so."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    names = [(label, phrase) for phrase, label in licences.NAMES.items()]
    found = licences.scan(docs, names + list(licences.TEMPLATES.items())).select("doc_id", "licences.*")
    base = F.filter("places", lambda p: p.template < len(names))
    firsts = F.transform("base", lambda p: p.first)
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")
    # words in any place, each counted once: places in order, each from where the ones before it end
    ordered = F.array_sort(F.transform("places", lambda p: F.struct(p.first.alias("first"), p.after.alias("after"))))
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(ordered, start, lambda a, p: F.struct(
        F.greatest(a.end, p.after).alias("end"), (a.words + F.greatest(F.lit(0).cast("long"), p.after - F.greatest(a.end, p.first))).alias("words")), lambda a: a.words)
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
        joined("base").alias("base_labels"), joined("places").alias("labels"), F.coalesce(covered / F.nullif(F.col("n_words"), F.lit(0)), F.lit(0.0)).alias("score"))
