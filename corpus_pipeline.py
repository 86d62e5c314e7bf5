"""Prepare a document corpus for training: filter, de-duplicate, clean and pack.

``run(spark, root)`` reads ``documents``, ``labels`` and ``benchmark`` from a
folder and applies the stages in order. Each stage works on all that the one
before it kept, and its result is written as Parquet before the next one reads
it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import decontamination, near_duplicates, packing, secrets, toxicity
from repolens.llm.jobs import id_remainder, read_table, small_batches, tokenizer_file
from repolens.session import scratch_path, use_utc


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity models accept."""
    small_batches(spark)
    model = toxicity.fit(docs, read_table(spark, root, "labels"), id_remainder(4) != 2)
    return toxicity.scored(docs, model).where(F.col("_toxicity") < toxicity.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    small_batches(spark)
    return near_duplicates.one_of_each_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    small_batches(spark)
    return decontamination.without_contaminated(docs, read_table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return secrets.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's tokens, with their place in training sequences."""
    small_batches(spark)
    return packing.packed(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8"), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder and return the last one's result."""
    use_utc(spark)
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
