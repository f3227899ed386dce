"""Token sequences written to disk in a shuffled training order.

Documents are tokenised and cut into sequences of a fixed number of ids. A
keyed Feistel permutation gives every sequence its slot in the training order:
it is a bijection of 0..N-1, so the order needs no sort by random numbers, is
the same for the same key, and any slot can be computed alone. Slots are dealt
by range to shards of fixed-stride records, so a trainer reads sequentially
and resumes at any slot by seeking to ``slot % records * stride``.

A record is the slot (8 bytes), the ids (2 bytes each, little-endian) and a
line feed. The last sequence of each input partition is filled up with the end
mark. Null texts count as empty, repeated rows are written as often as they
occur, an empty table gives no shards, and other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from answerlens.llm.tokens import word_encoder
from answerlens.plans.joins import bounded_broadcast
from answerlens.storage import saved

SEQUENCE_IDS = 2048
SHARD_RECORDS = 8192
_ROUNDS = 6


def slots(index: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slot of each sequence number below ``total``: a permutation chosen by ``key``.

    The Feistel network permutes the smallest even-bit domain that holds
    ``total``; a number that leaves the range walks on until it is back.
    """
    half = np.uint64(max(1, (max(1, total - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, _ROUNDS, dtype=np.uint64)
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def _encode_sequences(tokenizer: str, length: int, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, pack = word_encoder(tokenizer), zstandard.ZstdCompressor(level=1).compress
        part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, "<u2")
        end = np.array([end_id], "<u4").tobytes()

        def cut(ids: np.ndarray) -> pd.DataFrame:
            rows = ids.reshape(-1, length)
            return pd.DataFrame(
                {"part": part, "number": np.arange(len(rows)) + number, "ids": [pack(r.tobytes()) for r in rows]}
            )

        for batch in batches:
            for at in range(0, len(batch), 500):
                ids = b"".join([encoder.encode(t) + end for t in batch["text"][at : at + 500]])
                rest = np.concatenate((rest, np.frombuffer(ids, "<u4").astype("<u2")))
                full = len(rest) // length * length
                if full:
                    yield cut(rest[:full])
                    number, rest = number + full // length, rest[full:]
        if len(rest):
            yield cut(np.concatenate((rest, np.full(length - len(rest), end_id, "<u2"))))

    return encode


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at in range(0, len(batch), 2000):
            some = batch.iloc[at : at + 2000]
            yield pd.DataFrame(
                {
                    "record": [
                        int(slot).to_bytes(8, "little") + unpack(ids)
                        for slot, ids in zip(some["slot"], some["ids"], strict=True)
                    ]
                }
            )


def stride(length: int = SEQUENCE_IDS) -> int:
    """Bytes of a record with ``length`` ids."""
    return 8 + 2 * length + 1


def write_training_order(
    documents: DataFrame,
    tokenizer: str,
    path: str,
    key: int = 1,
    length: int = SEQUENCE_IDS,
    shard_records: int = SHARD_RECORDS,
    end_id: int = 2,
    text_col: str = "text",
) -> int:
    """Writes the shards into the new folder ``path``; returns the number of sequences.

    Token ids must fit into 16 bits. Shards sorted by file name follow each
    other; all but the last hold ``shard_records`` records.
    """
    texts = documents.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sequences = saved(
        texts.mapInPandas(_encode_sequences(tokenizer, length, end_id), "part bigint, number bigint, ids binary"),
        "training-sequences",
    )
    counts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    total = sequences.count()

    @F.pandas_udf("bigint")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(slots(index.to_numpy(), total, key))

    (
        sequences.join(bounded_broadcast(ahead), "part")
        .select(slot_of(F.col("ahead") + F.col("number")).alias("slot"), "ids")
        .repartitionById(max(1, -(-total // shard_records)), F.floor(F.col("slot") / shard_records).cast("int"))
        .sortWithinPartitions("slot")
        .mapInPandas(_records, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.text(path)
    )
    return total


def read_training_order(spark: SparkSession, path: str, length: int = SEQUENCE_IDS) -> DataFrame:
    """``slot, ids`` (little-endian unsigned 16-bit) of every record under ``path``."""
    records = spark.sparkContext.binaryRecords(os.path.join(path, "part-*"), stride(length))
    return records.map(lambda r: (int.from_bytes(r[:8], "little"), r[8:-1])).toDF("slot bigint, ids binary")
