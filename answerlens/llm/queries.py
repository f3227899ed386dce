"""Corpus operators applied to whole tables: one function of ``(spark, tables_dir)`` each.

Long outputs (ids, remaining bytes, formatted texts) are reported by digest;
the operators themselves return them. Tokenizer files are looked up in the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.llm import (
    decontamination,
    language_id,
    lexical_search,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    threads,
    training_order,
    vector_links,
)
from answerlens.llm.tokens import tokenizer_file
from answerlens.storage import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def training_order_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as shuffled fixed-stride shards; per record its slot, place and ids' digest."""
    path = new_work_dir(spark, "training-order")
    training_order.write_training_order(_table(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER), path)
    records = training_order.SHARD_RECORDS
    return training_order.read_training_order(spark, path).select(
        "slot",
        F.floor(F.col("slot") / records).alias("shard"),
        (F.col("slot") % records * training_order.stride()).alias("byte_offset"),
        (F.octet_length("ids") / 2).cast("bigint").alias("n_ids"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file(TOKENIZER))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it is 200-byte strings that occur elsewhere too."""
    found = repeats.remove_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("bigint").alias("n_spans"), "kept_sha256")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document, and which one of each class stays."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, by kind."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))
    listed = {k: F.expr(f"transform({k}, m -> concat('{k}:', m.start, ':', m.end))") for k in (*personal_data.KINDS, "learned")}
    base = F.concat(*(listed[k] for k in personal_data.KINDS))
    return found.select(
        "doc_id",
        *(F.size(k).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed["learned"]), ",").alias("spans"),
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Per tree of ``messages``, what reading its formatted conversation back gives."""
    found = threads.read_back(threads.conversations(messages))
    turns = F.expr("array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')")
    return found.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents importance resampling draws, with their log weights."""
    labels = _table(spark, tables_dir, "labels")
    drawn = quality.resample(_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return drawn.select("doc_id", "log_weight", "keep")


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding, how many of its label are nearly parallel, and their component."""
    return vector_links.vector_links(_table(spark, tables_dir, "embeddings"))


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document leaks."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.leaked_items(documents, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaked_items") > 0).alias("leaks"), "leaked_items")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(documents.where(~held_out))
    found = language_id.predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return lexical_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names, and where the exact phrases stand."""
    found = licenses.find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    exact = F.filter("licenses", lambda m: m.priority == 0)

    def labels(finds):
        return F.array_join(F.array_sort(F.array_distinct(finds.label)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(exact.start).cast("bigint").alias("first_word"),
        F.array_max(exact.start).cast("bigint").alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )
