"""Packing of tokenised documents into sequences of a fixed capacity.

Harmonic packing with cuts: a document is cut into pieces whose lengths are
whole fractions of the capacity (``capacity // k``), largest first. Pieces of
one length form a class, and each of its sequences holds exactly ``k`` pieces,
so where a piece goes follows from its rank in the class. Workers fill their
sequences independently; only counts per worker and class are combined, and
no token ids are shuffled. The few pieces that do not fill a last sequence of
their class (a number that depends on the capacity alone) are packed together,
longest first.

Null texts count as empty: such a document is just its end mark. Repeated rows
are packed as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.llm.tokens import word_encoder
from answerlens.plans.joins import bounded_broadcast
from answerlens.storage import saved

CAPACITY = 4096
END_ID = 2
_BATCH_BYTES = 16_000_000


def piece_sizes(capacity: int) -> np.ndarray:
    """Largest whole fraction of ``capacity`` that fits into each length up to it."""
    fits = np.zeros(capacity + 1, np.int64)
    sizes = np.unique(capacity // np.arange(1, capacity + 1))
    fits[sizes] = sizes
    return np.maximum.accumulate(fits)


def _encode_pieces(tokenizer: str, capacity: int, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, fits = word_encoder(tokenizer), piece_sizes(capacity).tolist()
        end = np.array([end_id], "<u4").tobytes()
        part, ranks = TaskContext.get().partitionId(), [0] * (capacity + 1)
        names = ["doc", "start", "length", "ids", "doc_tokens", "part", "rank"]
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                ids = encoder.encode(text) + end
                total, at = len(ids) // 4, 0
                while at < total:
                    size = fits[min(capacity, total - at)]
                    rows.append((doc, at, size, ids[4 * at : 4 * (at + size)], total, part, ranks[size]))
                    ranks[size] += 1
                    at += size
                held += len(ids)
                if held > _BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names)

    return encode


def place_rest(totals: dict[int, int], capacity: int) -> tuple[dict[int, int], list[tuple[int, int, int, int]]]:
    """First sequence of each class, and a place for each piece beyond its full sequences.

    ``totals`` counts the pieces of each length. A place is ``(length, rank,
    sequence, offset)``; pieces are placed longest first into the first
    sequence with room.
    """
    first, sequences, rest = {}, 0, []
    for size, count in sorted(totals.items(), reverse=True):
        each = capacity // size
        first[size] = sequences
        sequences += count // each
        rest += [(size, rank) for rank in range(count - count % each, count)]
    places, room = [], np.empty(0, np.int64)
    for size, rank in rest:
        fitting = np.flatnonzero(room >= size)
        if not len(fitting):
            room = np.append(room, capacity)
            fitting = [len(room) - 1]
        at = int(fitting[0])
        places.append((size, rank, sequences + at, int(capacity - room[at])))
        room[at] -= size
    return first, places


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: ``start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema["doc"].dataType.simpleString()
    pieces = saved(
        docs.mapInPandas(
            _encode_pieces(tokenizer, capacity, end_id),
            f"doc {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, part bigint, rank bigint",
        ),
        "packed-pieces",
    )
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    # One total for each of the at most 2 * sqrt(capacity) piece lengths.
    totals = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    first, rest = place_rest(totals, capacity)
    bases = spark.createDataFrame(list(first.items()), "length bigint, base bigint")
    places = spark.createDataFrame(rest, "length bigint, slot bigint, rest_sequence bigint, rest_offset bigint")
    each = F.floor(F.lit(capacity) / F.col("length"))
    return (
        pieces.join(bounded_broadcast(counts), ["part", "length"])
        .withColumn("slot", F.col("ahead") + F.col("rank"))
        .join(F.broadcast(bases), "length")
        .join(F.broadcast(places), ["length", "slot"], "left")
        .select(
            F.col("doc").alias(id_col),
            "start",
            "length",
            "ids",
            "doc_tokens",
            F.coalesce("rest_sequence", F.col("base") + F.floor(F.col("slot") / each)).alias("sequence_id"),
            F.coalesce("rest_offset", F.col("slot") % each * F.col("length")).alias("offset"),
        )
    )
