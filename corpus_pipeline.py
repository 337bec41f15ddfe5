"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the
columns of the ``documents`` table; the last one returns the packed pieces. A stage's
result is written to the shared folder and read again by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.packing import pack
from keyflow.llm.perplexity import quality_rules
from keyflow.llm.repeated_phrases import without_repeated_phrases
from keyflow.llm.secret_scan import find_secrets, redacted
from keyflow.llm.storage import stored
from keyflow.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
OTHERS = ("lang", "source", "n_chars")


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that are not ``kept``."""
    gone = verdicts.where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*COLUMNS)


def _with_length(docs: DataFrame, changed) -> DataFrame:
    return docs.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the repetition rules or the perplexity bands reject."""
    return _without(docs, quality_rules(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs))


def cut_repeated_phrases(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut 13-word passages that an earlier document has."""
    return _with_length(without_repeated_phrases(docs, carry=OTHERS), F.col("n_removed") > 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    found = find_secrets(docs, carry=OTHERS).withColumn("has", F.size("spans") > 0)
    text = F.when(F.col("has"), redacted(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return _with_length(found.withColumn("text", text), F.col("has"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces, with their tokens, in sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated phrases", cut_repeated_phrases),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(*COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
