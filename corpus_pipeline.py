"""Prepare a text corpus for training a language model, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, root) and returns what it keeps of
``docs``; the last one returns the packed sequences. ``root`` is a folder with the tables
``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import decontamination, ngram_join, packing, quality_classifier, quality_rules
from panelkit.sources.locations import run_dir
from panelkit.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge_quality(docs).where("kept").select(*docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled part of the corpus finds good."""
    model = quality_classifier.fit_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return quality_classifier.score_quality(docs, model).where("score >= 0.5").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id.

    Rows are compared one by one, whatever their ids: of a repeated row one stays, and different texts
    with the same id or without one stay apart. A row without an id stays only if no similar one has an id.
    """
    path = run_dir(spark, "numbered")
    # the texts' hashes spread rows without an id over the tasks
    (docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = spark.read.parquet(path)
    groups = ngram_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    found = decontamination.find_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored in the shared folder and read again."""
    docs, folder = read_table(spark, root, "documents"), run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
