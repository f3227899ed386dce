"""The best documents for each query by weighted term frequency, scores exact.

The index holds every document's term counts. It is searched part by part: each
part sorts its postings by impact and reads them in that order only (no random
access), keeping for every document a lower bound of its score from what was
read and an upper bound from the impact each list has reached. Reading goes on
until the bounds settle who is among the best, in which order, with which score.

Texts that are null or without terms match nothing. Documents without an id are
left out; rows that repeat an id, and queries that repeat one with another text,
are ranked on their own. A query given twice is answered once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from answerlens.llm.spelling import lower_ascii
from answerlens.storage import saved

#: Letters, digits and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Up to so many different query terms, only these are indexed, else all terms.
INDEXED_TERMS = 1_000_000
#: Queries answered by one pass over the index.
QUERIES_A_PASS = 2_000
_COUNTS = [("n", pa.int64()), ("terms", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]


def term_counts(texts: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """``id, n, terms, counts`` of ``id, text``: all terms with repeats, and each one (of ``only``) with its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                found = Counter(TERM.findall(lower_ascii(text or "")))
                wanted = sorted(found if only is None else found.keys() & only)
                sizes.append(found.total())
                terms.append(wanted)
                counts.append([found[t] for t in wanted])
            columns = [pa.array(v, t) for v, (_, t) in zip((sizes, terms, counts), _COUNTS)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *(name for name, _ in _COUNTS)])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(count, f"id {id_type}, n bigint, terms array<string>, counts array<bigint>")


def _read_by_impact(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, known: int):
    """Documents that may be among the best ``k`` (or reach the score ``known``), and all scores so far.

    Each list has documents and their impacts, highest first. The scores of the
    documents returned are final.
    """
    lower = np.zeros(documents, np.int64)
    at = [0] * len(lists)
    level = max((int(impacts[0]) for _, impacts in lists), default=0)
    wanted = np.ones(documents, bool)
    while True:
        upper, ahead = lower, 0
        for i, (found, impacts) in enumerate(lists):
            to = len(impacts) - int(np.searchsorted(impacts[::-1], level))
            new = slice(at[i], to)
            fresh = wanted[found[new]]
            lower[found[new][fresh]] += impacts[new][fresh]
            at[i] = to
        if level == 0:
            return np.flatnonzero(wanted & (lower >= max(known, 1))), lower
        upper = lower.copy()
        for i, (found, impacts) in enumerate(lists):
            if at[i] < len(impacts):
                # What this list may still add to documents that it has not shown yet.
                upper += impacts[at[i]]
                upper[found[: at[i]]] -= impacts[at[i]]
                ahead += int(impacts[at[i]])
        reached = known if documents < k else max(known, int(np.partition(lower, documents - k)[documents - k]))
        # Once no document still unseen can get in, the rest is read for those in question only.
        if ahead < reached:
            wanted = upper >= reached
            level = 0
        else:
            level //= 2


def _searcher(queries: list[Row], documents: int, terms_in_all: int, k: int, out: pa.Schema):
    """A function over batches of the index that yields each query's best ``k`` documents in them."""
    vocabulary = sorted({t.term for q in queries for t in q.terms})
    code = {term: i for i, term in enumerate(vocabulary)}
    weight = np.zeros(len(vocabulary), np.int64)
    for q in queries:
        for t in q.terms:
            weight[code[t.term]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * t.df + 1)))
    wanted = [[(code[t.term], t.times) for t in q.terms] for q in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, object]]] = [[] for _ in queries]
        for batch in batches:
            length = 75 + 25 * batch["n"].to_numpy() * documents // terms_in_all
            row = pc.list_parent_indices(batch["terms"]).to_numpy()
            term = pc.index_in(batch["terms"].flatten(), pa.array(vocabulary, pa.string())).fill_null(-1).to_numpy()
            times = batch["counts"].flatten().to_numpy()
            impact = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * length[row]))
            impact[term < 0] = 0
            order = np.lexsort((-impact, term))
            order = order[impact[order] > 0]
            row, term, impact = row[order], term[order], impact[order]
            starts = np.searchsorted(term, np.arange(len(vocabulary) + 1))
            for i, query in enumerate(wanted):
                parts = [(slice(starts[c], starts[c + 1]), n) for c, n in query if starts[c] < starts[c + 1]]
                lists = [(row[part], impact[part] * n) for part, n in parts]
                known = -best[i][-1][0] if len(best[i]) == k else 0
                found, scores = _read_by_impact(lists, batch.num_rows, k, known)
                ids = batch["id"].take(pa.array(found)).to_pylist()
                best[i] = sorted([*best[i], *zip((-scores[found]).tolist(), ids)])[:k]
        for query, found in zip(queries, best):
            columns = [[query.id] * len(found), [query.query] * len(found), [d for _, d in found], [-s for s, _ in found]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    return search


def best_documents(documents: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``documents`` for each text of ``queries``."""
    spark = documents.sparkSession
    asked = queries.select(F.col("item_id").alias("id"), "text").distinct()
    asked = saved(term_counts(asked), "query-terms")
    terms = asked.select(F.explode("terms").alias("term")).distinct()
    few = [r.term for r in terms.limit(INDEXED_TERMS + 1).collect()]
    only = frozenset(few) if len(few) <= INDEXED_TERMS else None
    texts = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text")
    index = saved(term_counts(texts, only), "term-index")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()

    held = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    passes = math.ceil(asked.count() / QUERIES_A_PASS)
    share = F.pmod(F.xxhash64("id", "terms"), F.lit(max(passes, 1)))
    weighed = saved(
        asked.select("id", share.alias("share"), F.xxhash64("id", "terms", "counts").alias("query"),
                     F.inline(F.arrays_zip("terms", "counts")).alias("term", "times"))
        .join(held, "term")
        .groupBy("share", "query", "id")
        .agg(F.collect_list(F.struct("term", "times", "df")).alias("terms")),
        "query-weights",
    )
    types = {"item_id": queries.schema["item_id"].dataType, "query": LongType(), "doc_id": documents.schema["doc_id"].dataType, "score": LongType()}
    schema = StructType([StructField(name, kind) for name, kind in types.items()])
    found = spark.createDataFrame([], schema)
    for number in range(passes):
        part = weighed.where(F.col("share") == number).collect()
        search = _searcher(part, totals.documents, totals.terms, k, to_arrow_schema(schema))
        found = found.unionByName(index.mapInArrow(search, schema))
    order = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
