"""The operators over whole tables of a data folder: functions of a session and the folder's path."""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.curriculum_mix import mix_sources
from cohortlens.llm.embedding_duplicates import near_duplicate_vectors
from cohortlens.llm.filter_audit import audit_filters, failing_ids, repeated_text_ids
from cohortlens.llm.language_profiles import identify_languages, language_prototypes
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.neighbour_graph import nearest_neighbours
from cohortlens.llm.piece_sampling import sample_pieces
from cohortlens.llm.repeated_passages import remove_repeated_passages
from cohortlens.llm.secret_scan import find_secrets
from cohortlens.llm.token_fertility import judge_quality
from cohortlens.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cohortlens.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a hash of their number, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """The toxicity model of the folder's labelled documents that are not held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return fit_toxicity(documents.join(_table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic"), "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a lexicon learned from the labelled ones."""
    scored = score_toxicity(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_terms")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by prototypes learned from the documents that are not held out."""
    documents = _table(spark, folder, "documents")
    found = identify_languages(documents, language_prototypes(documents.where(~_held_out())))
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles; one of each is kept."""
    return near_duplicate_groups(_table(spark, folder, "documents"), words=4, percent=80)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes or more that occur elsewhere."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"), length=200)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts per known form and as spans."""
    found = find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    return found.select(
        "doc.doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_pieces(_table(spark, folder, "documents"), model)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts and tokeniser fertility of every document, and whether it is kept.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge_quality(_table(spark, folder, "documents"), model)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources with weights 3, 1, 2, of one and a half times their words."""
    return mix_sources(_table(spark, folder, "documents"), weights=[3, 1, 2], budget_percent=150, most_repeats=2)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.93; one of each is kept."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), threshold=0.93)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Five filters over all documents in every order: A short, B repetitive, C shouting, D odd signs, E copies."""
    documents = _table(spark, folder, "documents")
    text = F.coalesce("text", F.lit(""))
    n_words = F.size("words")
    conditions = {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
        "C": 100 * (F.length(text) - F.length(F.translate(text, string.ascii_uppercase, ""))) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }
    words = documents.withColumn("words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    failing = failing_ids(words, conditions) | {"E": repeated_text_ids(documents)}
    labels = _table(spark, folder, "labels")
    watched = {name: labels.where(condition).select("doc_id") for name, condition in (("good", "quality = 1"), ("toxic", "toxic = 1"))}
    audit = audit_filters(documents, failing, watched)
    return audit.select(
        "part", F.array_join("filter_order", "").alias("filter_order"), "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as four codebook entries, with the errors this causes per vector and per label."""
    codes, codebooks = compress_vectors(_table(spark, folder, "embeddings"))
    codes = codes.checkpoint()
    of_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digests = {width: hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest() for width, books in codebooks.items()}
    digest = F.coalesce(*(F.when(F.col("length") == width, F.lit(x)) for width, x in digests.items()), F.lit(None).cast("string"))
    code = F.array_join(F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", code.alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
