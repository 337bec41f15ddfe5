"""The corpus jobs: each applies one operator to the whole ``documents`` (or
``embeddings``) table of a folder and returns a digest of its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.byte_bpe import encode_and_decode
from keyflow.llm.lexical_search import best_documents
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.packing import pack
from keyflow.llm.periodic_runs import periodic_runs
from keyflow.llm.perplexity import quality_rules
from keyflow.llm.positive_unlabelled import quality_scores
from keyflow.llm.repeated_bytes import without_repeated_bytes
from keyflow.llm.repeated_phrases import without_repeated_phrases
from keyflow.llm.secret_scan import BASE_RULES, find_secrets
from keyflow.llm.sharding import mixture_shards
from keyflow.llm.token_counts import token_counts
from keyflow.llm.vector_graph import nearest_neighbours
from keyflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts, each with the corpus's mixture of sources."""
    return mixture_shards(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    kinds = [r.kind for r in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(of(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the verdict of the perplexity bands for each document."""
    return quality_rules(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "surprise", "low", "high")


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded by byte-level BPE and decoded again, as digests."""
    ranks = _vocabulary_file("byte_bpe_50k.tiktoken")
    return encode_and_decode(_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's pieces with their places in sequences of 4096 tokens."""
    return pack(_table(spark, data_dir, "documents"), _vocabulary_file("word_bpe_49k.json")).drop("token_ids")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt without the third of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = quality_scores(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth id."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def documents_without_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 13-word passages of earlier ones, as a digest."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return without_repeated_phrases(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the 50-byte strings of earlier ones, as a digest."""
    return without_repeated_bytes(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, the one with the most periods, and
    digests of all runs and of the text without their repeats."""
    found = periodic_runs(docs)
    # Runs come by start, then period; a later one must have more periods to win.
    most = F.reduce("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    exponent = F.expr("1000 * most.length div most.period")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        exponent.alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    counts = token_counts(_table(spark, data_dir, "documents"), _vocabulary_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
