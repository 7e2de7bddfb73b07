"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before it kept. Its result is written as Parquet
and read again, so a stopped run loses one stage at most. Lists of document
ids are merged with the documents, never broadcast: they grow with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm import mixing, near_copies, packing, quality, toxicity
from martlake.llm.queries import grades
from martlake.session import keep

#: Permitted lengths of training sequences, in words.
SIZES = (512, 1024, 2048, 4096, 8192)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.3, repeated rows and those without text included."""
    net = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(apart(docs), net, "score").where("score < 0.3").select("doc.*")


def drop_unusable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier than not above the lowest grade; NULL and blank texts go."""
    model = quality.train(docs, grades(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return quality.rate(apart(docs), model, "rating").where("rating.above_lowest >= 0.5").select("doc.*")


def apart(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc`` beside its text, so that new columns cannot clash with those of ``docs``."""
    return docs.select(F.struct("*").alias("doc"), "text")


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as the struct ``doc``, beside a number of its own, ``row``: a doc_id may be repeated or NULL."""
    return keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the smallest doc_id, of each group of near copies; rows without doc_id come last."""
    rows = numbered(docs)
    groups = near_copies.near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row")
    names = rows.select("row", "doc.doc_id", F.xxhash64("doc.text").alias("text_hash"))
    first = names.join(groups.hint("merge"), "row").groupBy("group_id").agg(F.min_by("row", order).alias("row")).select("row")
    return rows.join(keep(first, "kept").hint("merge"), "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mixture takes it: half as many words again as there are, by source weights 3, 1, 2."""
    rows = numbered(docs)
    # chosen by what a row holds, so that reruns agree however the rows are numbered
    named = rows.select("row", F.xxhash64("doc.doc_id", "doc.text").alias("doc_id"), "doc.source", "doc.text")
    copies = keep(mixing.mix(named, weights=(3, 1, 2), budget=1.5, also=["row"]).where("copies > 0").select("row", "copies"), "copies")
    return rows.join(copies.hint("merge"), "row").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The text of training sequences of at most 8192 words, one row for each piece of a document in one.

    The pieces of a ``sequence_id``, in the order of ``position``, are its text.
    ``capacity`` is the permitted length the sequence was given. ``start`` and
    ``tokens`` say which words of its document a piece holds; white space
    within it stays. A document without doc_id keeps NULL there, one that is
    repeated is packed each time, and one without words has no place.
    """
    rows = numbered(docs)
    placed = packing.pack(rows.select(F.col("row").alias("doc_id"), "doc.text"), mixing.words(F.col("text")), SIZES).withColumnRenamed("doc_id", "row")
    # long texts are cut once, before they meet the places of their pieces
    cut = F.regexp_extract_all("doc.text", F.lit(f"(?:[^\\x20\\x09-\\x0D]++[\\x20\\x09-\\x0D]*+){{1,{max(SIZES)}}}+"), F.lit(0))
    pieces = rows.select("row", "doc.doc_id", F.posexplode(cut).alias("piece", "text"))
    return placed.join(pieces.hint("merge"), ["row", "piece"]).select("sequence_id", "capacity", "position", "doc_id", "piece", "start", "tokens", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_unusable),
    ("MinHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
