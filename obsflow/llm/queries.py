"""Training-data jobs over the tables of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels``, ``benchmark`` and ``embeddings``.  Each job applies one operator to
its whole table and returns one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm import packing, quality, simhash, toxicity, vectors
from obsflow.llm.alignment import align_tokens
from obsflow.llm.decontamination import drop_contaminated, find_contamination
from obsflow.llm.licenses import PHRASES, find_licenses
from obsflow.llm.line_dedup import drop_boilerplate
from obsflow.llm.secret_scan import scan_history
from obsflow.llm.tables import free_name
from obsflow.llm.tokens import Tokenizer
from obsflow.session import run_folder, written
from obsflow.sources.tables import read_table

#: Documents at or above this score are toxic.
TOXIC = 0.5
#: Documents at or above this score are good.
GOOD = 0.5
#: One labelled document in so many is never learned from.
FOLDS = 5
BASE_SECRETS = ("assign", "access", "hex")


def _held_out(key: Column) -> Column:
    return F.crc32(key.cast("string").cast("binary")) % FOLDS == 0


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts per kind and as spans.

    The ledger is new in each run, so every distinct text is scanned once.
    """
    docs = read_table(spark, folder, "documents")
    found = scan_history(docs, "doc_id", "text", run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("findings").alias("spans"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as padded token batches: one row per sequence."""
    return packing.length_buckets(read_table(spark, folder, "documents"), "doc_id", "text", Tokenizer())


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the benchmark items and the words that it shares with them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    c = "contamination"
    return found.select(
        "doc_id", f"{c}.n_words", f"{c}.n_hit", F.size(f"{c}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{c}.items", ","), 256).alias("items_sha256"), f"{c}.contaminated", f"{c}.items", f"{c}.hits",
    )


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, folder, "documents"), "source", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = find_licenses(read_table(spark, folder, "documents"), "doc_id", "text")
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("phrases", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda p: p["last"])).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def _toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return toxicity.fit_toxicity(docs, labels, "doc_id", "text", "toxic")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, "text", _toxicity_model(spark, docs, folder))
    return scored.select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    measured = written(quality.measure(docs, "text").drop("text"), "document-statistics")
    model = quality.fit_quality(measured, read_table(spark, folder, "labels").where(~held_out), "doc_id", "quality")
    return quality.score_quality(measured, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= GOOD).cast("int").alias("predicted")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    found, _ = align_tokens(read_table(spark, folder, "documents"), "doc_id", "text")
    return found


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, among those with its label."""
    found = vectors.link_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), "kept")


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without toxic documents."""
    score = free_name(docs, "toxicity")
    scored = toxicity.score_toxicity(docs, "text", _toxicity_model(spark, docs, folder), score)
    return scored.where(F.col(score) < TOXIC).drop(score)


def keep_own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the boilerplate lines of their source."""
    count = free_name(docs, "n_dropped")
    return drop_boilerplate(docs, "source", "text", count=count).drop(count)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` as padded token batches."""
    return packing.length_buckets(docs, "doc_id", "text", Tokenizer())
