"""The corpus operators over a folder of Parquet tables, one function of (spark, data_dir) each.

Each returns one row per document with what the operator decided, as ids,
counts and digests that can be compared across runs and stores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import (
    exact_duplicates, language_id, mixing, near_duplicates, packing, periodic_runs, quality_outliers, ranked_search,
    repeated_passages, token_counts, toxicity,
)
from spokewise.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
TOXIC_SCORE = 0.7


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("group_id").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes."""
    plan, _ = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, for the tokenizer in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, definition)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted as training windows and read back: turns and learned text per conversation, as digests."""
    from spokewise.llm.chat_windows import chat_windows, read_windows

    read = read_windows(chat_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    found = exact_duplicates.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_id.language_samples(docs.where(~_held_out(F.col("doc_id"))))
    found = language_id.identify_languages(docs, samples)
    return found.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_outliers.judge_quality(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id").drop("key")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that every document loses with the passages that occur elsewhere, and a digest of the rest."""
    found = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in wording to every benchmark item."""
    found = ranked_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs per document: their number, the one with most periods, and digests of all runs and of the collapsed text."""
    found = periodic_runs.periodic_runs(docs)
    longer = lambda a, b: b["length"] * a["period"] - a["length"] * b["period"]
    order = lambda a, b: F.when(longer(a, b) != 0, F.signum(longer(a, b))).otherwise(F.signum(
        F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))).cast("int")
    best = F.get(F.array_sort("runs", order), F.lit(0))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return (found.withColumn("best", best)
            .select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return found.select(F.col("id").alias("doc_id"), _held_out(F.col("id")).alias("held_out"), "score",
                        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
