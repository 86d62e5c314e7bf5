"""Corpus jobs over a folder of tables: ``job(spark, root) -> DataFrame``.

Each runs one operator of this package over the whole ``documents`` table.
Vocabulary files come from the folder that the environment variable
``TOKENIZER_DIR`` names unless a path is given; only the session's own process
reads them.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import (
    byte_pairs,
    decontamination,
    importance,
    lattice_scores,
    near_duplicates,
    packing,
    quality_rules,
    repeated_bytes,
    repeated_words,
    secrets,
    spelling,
    token_counts,
    toxicity,
)
from repolens.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Let Python workers receive about 4 MB of rows at a time, however long the texts are.

    Jobs that follow each other reuse their workers, which keep what they once
    took, so an executor's memory depends on the largest batch of them all.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def tokenizer_file(name: str, path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A stable fold for a document: the CRC-32 of its id as text, divided by ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    pieces = token_counts.sentencepiece_pieces(tokenizer_file("piece_bpe_32k.model", vocabulary))
    return token_counts.token_counts(read_table(spark, root, "documents"), pieces)


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document contains the item."""
    docs, items = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return decontamination.contaminated(docs, items).select("doc_id", "item_id", "containment")


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of near copies that it belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents")).select("doc_id", "class_id")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return secrets.secret_spans(read_table(spark, root, "documents"))


def score_texts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Log-probability of every document; a tenth of them is held out from learning."""
    vocabulary = Path(tokenizer_file("word_bpe_49k.json", tokenizer)).read_text(encoding="utf-8")
    return lattice_scores.text_scores(read_table(spark, root, "documents"), id_remainder(10) == 0, vocabulary)


def pack_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens."""
    vocabulary = Path(tokenizer_file("word_bpe_49k.json", tokenizer)).read_text(encoding="utf-8")
    return packing.packed(read_table(spark, root, "documents"), vocabulary)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs, held_out = read_table(spark, root, "documents"), id_remainder(4) == 2
    model = toxicity.fit(docs, read_table(spark, root, "labels"), ~held_out)
    return toxicity.scored(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("_toxicity").alias("score"),
        (F.col("_toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    left = repeated_bytes.without_repeated_bytes(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    left = repeated_words.without_repeated_words(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the fixed limits and the learnt rules keep."""
    docs = read_table(spark, root, "documents")
    return quality_rules.judged(docs, quality_rules.fit_rules(docs, read_table(spark, root, "labels")))


def encode_bytes(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Byte-level tokens of every document, and a digest of what they decode to."""
    encoding = byte_pairs.load_encoding(tokenizer_file("byte_bpe_50k.tiktoken", ranks))
    tokens = byte_pairs.encoded(read_table(spark, root, "documents"), encoding)
    return byte_pairs.decoded(tokens, encoding).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text_bytes", 256).alias("decoded_sha256"),
    )


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Frequent words of all documents and the far more frequent word that each is a variant of."""
    return spelling.spelling_variants(read_table(spark, root, "documents"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    docs, target = (read_table(spark, root, name) for name in ("documents", "benchmark"))
    return importance.resampled(docs, target).select("doc_id", "n_features", "weight", "score", "rank")
