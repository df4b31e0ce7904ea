"""Prepare a folder's documents for training, in five stages.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it left, and the data folder.  ``run`` applies them all
and writes what each stage leaves below the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.curriculum_mix import mix_sources
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.piece_sampling import sample_pieces
from cohortlens.llm.secret_scan import find_secrets, redacted
from cohortlens.llm.toxicity import fit_toxicity, without_toxic
from cohortlens.session import scratch_path


def _key() -> Column:
    """The document's number, or one made from the text where it is missing."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    model = fit_toxicity(docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id"))
    return without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles."""
    keyed = docs.select(_key().alias("key"), F.struct("*").alias("doc"))
    groups = near_duplicate_groups(keyed.select("key", "doc.text"), words=5, percent=80, doc_id="key")
    dropped = groups.where("not kept").select(F.col("doc_id").alias("key"))
    return keyed.join(dropped, "key", "left_anti").dropDuplicates(["key"]).select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    clean = find_secrets(docs).select("doc", redacted(F.col("doc.text"), F.col("secrets")).alias("clean_text"))
    text = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return clean.select(*(text.get(name, F.col("doc")[name]).alias(name) for name in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them: whole passes, and the last one if it takes half."""
    keyed = docs.select(_key().alias("key"), F.struct("*").alias("doc")).dropDuplicates(["key"])
    mix = mix_sources(keyed.select("key", "doc.text", "doc.source"), weights=[3, 1, 2], budget_percent=150, most_repeats=2, doc_id="key")
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    taken = mix.where("size > 0").select(F.col("doc_id").alias("key"), F.explode(F.slice("positions", F.lit(1), times)).alias("position"))
    repeated = keyed.join(taken, "key")
    return repeated.orderBy("position", "key").select("doc.*")


def sample_segmentations(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sampled segmentation of every document, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_to_weights),
    ("pieces", sample_segmentations),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """What the last stage makes of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
