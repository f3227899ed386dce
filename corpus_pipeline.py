"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.llm import decontamination, near_duplicates, packing, personal_data, quality
from answerlens.llm.queries import TOKENIZER
from answerlens.llm.tokens import tokenizer_file
from answerlens.storage import new_work_dir

#: Benchmark items of fewer words occur in ordinary text by chance and get no document dropped.
LEAST_ITEM_WORDS = 5


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents unlike those labelled as good and not toxic."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    return quality.resample(docs, labels).where("keep").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    dropped = near_duplicates.near_duplicates(docs).where("not keep").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold benchmark questions of at least ``LEAST_ITEM_WORDS`` words."""
    benchmark = spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet"))
    long_enough = benchmark.where(F.size(F.split(F.trim("text"), r"\s+")) >= LEAST_ITEM_WORDS)
    return decontamination.leaked_items(docs, long_enough).where("size(leaked_items) = 0").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs).withColumn("text", personal_data.masked())
    return found.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 4096."""
    return packing.pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality selection", select_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data masking", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
