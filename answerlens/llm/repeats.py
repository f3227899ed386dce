"""Exact removal of byte strings that occur more than once in a corpus.

Every byte covered by a ``length``-byte string that also starts anywhere else
(in another document or the same one) is removed, judged on the input. Work
is proportional to the repeated text, not to pairs of documents:

1. Each document is cut into runs of window starts that share a
   content-chosen anchor (``anchors.runs``). A run whose anchor occurs once
   cannot hold a repeat; a run whose whole text occurs twice is one.
2. Only runs whose anchor recurs in *different* surroundings, the edges of
   repeated passages, stay undecided. Their distinct texts are gathered by
   anchor into blocks, whose suffixes are sorted by a difference cover and
   compared with their neighbours (``suffixes``).
3. An anchor with very many different surroundings would not fit one block;
   its windows are named by a 128-bit hash and counted instead.

Null texts count as empty, texts shorter than ``length`` bytes keep all.
Extra columns of the input are ignored; its id column may hold any bigint,
and a row per document comes back, repeated ids included if they are rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.llm import anchors, suffixes
from answerlens.storage import saved

#: An anchor with more different surroundings, which might not fit one block of
#: suffixes (each takes up to 368 bytes of 2 MB), is counted by hashed windows.
GROUP_RUNS = 5000


def _find_runs(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, size = [], 0
            for doc, text in zip(batch["doc"], batch["text"], strict=True):
                anchor, content, first, last = anchors.runs(text.encode(), length)
                parts.append((np.full(len(anchor), doc), anchor, content, first, last))
                size += len(anchor)
                if size > 100_000:
                    yield _frame(parts)
                    parts, size = [], 0
            if size:
                yield _frame(parts)

    return find


def _frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    names = ("doc", "anchor", "content", "first", "last")
    return pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*parts, strict=True), strict=True)})


def _cut_texts(length: int):
    """The text of each run that needs comparing."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for doc, text, asked in zip(batch["doc"], batch["text"], batch["asked"], strict=True):
                data = text.encode()
                for r in asked:
                    piece = data[r["first"] : r["last"] + length]
                    rows.append((doc, r["anchor"], r["first"], r["open"], r["wide"], piece))
                    size += len(piece)
                if size > 8_000_000:
                    yield pd.DataFrame(rows, columns=["doc", "anchor", "first", "open", "wide", "piece"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc", "anchor", "first", "open", "wide", "piece"])

    return cut


def _spans(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each stretch of true values."""
    edges = np.diff(np.r_[0, marked.astype(np.int8), 0])
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _compare_blocks(length: int):
    """Sorts the suffixes of whole anchor groups, several to a block."""

    def solve(rows: list[tuple]) -> pd.DataFrame:
        text = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        sizes = np.array([len(r[3]) for r in rows])
        starts = np.cumsum(sizes) - sizes
        left = np.repeat(starts + sizes, sizes) - np.arange(len(text))
        repeated = suffixes.repeated_starts(text, left >= length, length)
        found = []
        for (doc, first, is_open, piece), at in zip(rows, starts.tolist(), strict=True):
            if is_open:
                for i, j in zip(*_spans(repeated[at : at + len(piece)]), strict=True):
                    found.append((doc, first + int(i), first + int(j)))
        return pd.DataFrame(found, columns=["doc", "first", "last"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[tuple] = []
        group: list[tuple] = []
        size = group_size = 0
        anchor = None
        for batch in batches:
            for doc, key, first, is_open, piece in zip(
                batch["doc"], batch["anchor"], batch["first"], batch["open"], batch["piece"], strict=True
            ):
                if key != anchor:
                    if size + group_size > suffixes.FAST_SYMBOLS and block:
                        yield solve(block)
                        block, size = [], 0
                    block, size = block + group, size + group_size
                    group, group_size, anchor = [], 0, key
                group.append((doc, first, is_open, piece))
                group_size += len(piece)
        for rows in (block, group):
            if rows:
                yield solve(rows)

    return compare


def _name_windows(length: int):
    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, first, is_open, piece in zip(
                batch["doc"], batch["first"], batch["open"], batch["piece"], strict=True
            ):
                view = memoryview(piece)
                starts = range(len(piece) - length + 1)
                yield pd.DataFrame(
                    {
                        "doc": doc,
                        "first": np.arange(len(starts)) + first,
                        "open": is_open,
                        "name": [xxhash.xxh3_128_digest(view[i : i + length]) for i in starts],
                    }
                )

    return name


def _remove(length: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch["doc"], batch["text"], batch["spans"], strict=True):
                data = text.encode()
                at, kept, removed, pieces = 0, hashlib.sha256(), [], []
                for first, last in sorted((s["first"], s["last"] + length) for s in spans) if spans is not None else ():
                    if removed and first <= removed[-1][1]:
                        removed[-1][1] = max(removed[-1][1], last)
                    else:
                        removed.append([first, last])
                for first, last in removed:
                    pieces.append(data[at:first])
                    at = last
                pieces.append(data[at:])
                rest = b"".join(pieces)
                kept.update(rest)
                rows.append((doc, len(data), len(data) - len(rest), removed, rest, kept.hexdigest()))
            yield pd.DataFrame(rows, columns=["doc", "n_bytes", "n_removed", "removed", "kept", "kept_sha256"])

    return remove


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc, first, last)``: ranges of window starts whose ``length`` bytes occur elsewhere too.

    ``docs`` has ``doc`` (bigint, unique) and ``text`` (not null).
    """
    runs = saved(
        docs.mapInPandas(_find_runs(length), "doc bigint, anchor bigint, content bigint, first bigint, last bigint"),
        "repeat-runs",
    )
    texts = runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "last")).alias("at")
    )
    wide = texts.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    whole = runs.join(texts.where("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    asked = (
        texts.join(wide, "anchor")
        .select(
            "at.*", "anchor", (F.col("copies") == 1).alias("open"), (F.col("texts") > GROUP_RUNS).alias("wide")
        )
        .groupBy("doc")
        .agg(F.collect_list(F.struct("first", "last", "anchor", "open", "wide")).alias("asked"))
    )
    pieces = docs.join(asked, "doc").mapInPandas(
        _cut_texts(length), "doc bigint, anchor bigint, first bigint, open boolean, wide boolean, piece binary"
    )
    pieces = saved(pieces, "repeat-edges")
    sorted_edges = (
        pieces.where("not wide")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_compare_blocks(length), "doc bigint, first bigint, last bigint")
    )
    windows = pieces.where("wide").mapInPandas(
        _name_windows(length), "doc bigint, first bigint, open boolean, name binary"
    )
    common = windows.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    named_edges = windows.where("open").join(common, "name", "left_semi").select("doc", "first", F.col("first").alias("last"))
    return whole.select("doc", "first", "last").unionByName(sorted_edges).unionByName(named_edges)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per document: ``n_bytes, n_removed, removed`` (byte ranges), ``kept`` (remaining bytes), ``kept_sha256``."""
    docs = documents.select(
        F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    spans = repeated_spans(docs, length).groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return (
        docs.join(spans, "doc", "left")
        .mapInPandas(
            _remove(length),
            "doc bigint, n_bytes bigint, n_removed bigint, removed array<array<bigint>>, kept binary, kept_sha256 string",
        )
        .withColumnRenamed("doc", id_col)
    )
