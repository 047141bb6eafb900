"""Ready-made jobs over one folder of tables, each applying one operator with production settings.

Every function takes a session and the folder that holds the tables as Parquet, and returns
the operator's result with one row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apotheca.llm import exact_repeats, importance, license_match, main_text, mixing, near_duplicates, quality, secret_scan, template_leaks, token_counts, toxicity


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text, whether it breaks a fixed rule, and the adaptive verdict."""
    judged = quality.judge_quality(documents(spark, folder))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of likely credentials in each text, with counts and a digest of the patterned ones."""
    found = secret_scan.find_secrets(documents(spark, folder)).select("doc_id", "secrets")
    named = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.spans_text(named), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each text, and whether it exceeds a context of 2,048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = token_counts.count_tokens(documents(spark, folder).select("doc_id", "text"), vocabulary)
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"),
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of documents with sources weighted by the root of their size; a row per copy."""
    docs = documents(spark, folder)
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), copy="copy")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each text, with labels and the best template's covered share."""
    found = license_match.find_licenses(documents(spark, folder).select("doc_id", "text")).select("doc_id", "licenses.*")
    starts = F.transform("places", lambda p: p["start"])
    named = F.transform("places", lambda p: p["label"])
    covered = F.transform("spans", lambda s: s["label"])
    share = F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, covered)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(share).alias("score"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text by a model fitted without the fifth of the documents held out."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model, into="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, one row per document and question."""
    return template_leaks.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(documents(spark, folder), similarity=0.85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without passages of 100 bytes that occurred earlier."""
    left = exact_repeats.remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's wording, and the rank of those drawn by it."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.resample(documents(spark, folder), target).select("doc_id", "n_features", "weight", "score", "rank")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, and its length in code points."""
    pages = main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
