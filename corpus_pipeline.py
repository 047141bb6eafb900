"""Turn raw documents into a training mix, one stage after another.

Documents of poor quality go, then near duplicates but for one of each group, then those
that hold benchmark questions. Credentials are masked, and sources are mixed to target
weights. Each stage works on all that the one before it kept, and its result is written
before the next one starts, so a lost executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apotheca.llm.frames import stored
from apotheca.llm.mixing import mix_sources, tempered_weights
from apotheca.llm.near_duplicates import drop_near_duplicates
from apotheca.llm.quality import keep_good_documents
from apotheca.llm.secret_scan import mask_secrets
from apotheca.llm.template_leaks import drop_leaks


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_good_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mask_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs, tempered_weights(docs), copy="copy")


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
