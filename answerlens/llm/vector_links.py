"""Links between embeddings of high cosine, by product quantisation without loss.

Vectors of one label are assigned to coarse cells; what the cell's centre
leaves over is quantised by parts to one-byte codes. Two bounds keep every link:
a cell is probed unless the triangle inequality rules out that any of its vectors
is close enough, and a vector is passed on unless the distance to its code exceeds
the limit by more than its own quantisation error. What passes is compared by
exact cosine in double precision.

Cells are cut into blocks of bounded size, and the blocks of a label are dealt to
parts that one task each can hold. Other parts send their codes only, a fraction
of the vectors; of a pair of blocks in different parts, just the vectors that pass
are sent to be compared. Only counts and, per pair of blocks, a few links that
connect the same vectors leave a task, never all pairs. Identical vectors are
compared once and counted as often as they occur.

A vector links with nothing if it or its label is null, if it is zero, or if
it holds a null or a non-finite value. Only vectors with the same number of
components are compared. Rows repeating an id are vectors of their own that share its counts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.operators.components import connected_components
from answerlens.storage import saved

COSINE = 0.93
#: Vectors that the cells and codes are fitted on at most.
FIT_ROWS = 20_000
BLOCK_ROWS = 1024
#: Numbers in the vectors that one task holds while codes of others pass by.
PART_VALUES = 1 << 23
#: Components of a vector that share a one-byte code.
CODED = 4
#: Codes are compared in single precision.
_SLACK = 1e-4


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    away = (centres**2).sum(axis=1) - 2 * points @ centres.T
    return away.argmin(axis=1)


def _means(points: np.ndarray, count: int, rng: np.random.Generator, steps: int = 8) -> np.ndarray:
    """Centres of ``count`` groups of the points (k-means)."""
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(steps):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


class Codes:
    """Coarse centres, and for each part of a vector up to 256 centres of what they leave over."""

    def __init__(self, sample: np.ndarray, rows: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        cells = int(np.clip(np.sqrt(rows) / 8, 1, 4096))
        self.centres = _means(sample, cells, rng)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), -(-sample.shape[1] // CODED))
        self.books = [_means(rest[:, p], min(256, max(1, len(rest) // 4)), rng) for p in self.parts]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cell, codes, quantisation error and distance to the cell's centre."""
        cell = _nearest(vectors, self.centres)
        rest = vectors - self.centres[cell]
        codes = np.stack([_nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        error = np.sqrt(sum(((rest[:, p] - b[c]) ** 2).sum(axis=1) for p, b, c in zip(self.parts, self.books, codes.T, strict=True)))
        return cell, codes.astype(np.uint8), error, np.sqrt((rest**2).sum(axis=1))

    def decode(self, cell: int, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes of a cell stand for."""
        return self.centres[cell] + np.concatenate([b[c] for b, c in zip(self.books, codes.T, strict=True)], axis=1)


def _units(values: np.ndarray, width: int = 0) -> np.ndarray:
    """Rows scaled to length one in double precision, with zeros up to ``width``."""
    # By the largest component first, so that squares neither overflow nor vanish.
    out = values.astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    out /= np.sqrt((out * out).sum(axis=1, keepdims=True))
    return np.pad(out, ((0, 0), (0, max(0, width - out.shape[1]))))


def _components(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest column-side label joined to each row and column of a link matrix."""
    columns = np.arange(near.shape[1])
    far = near.shape[1]
    while True:
        rows = np.where(near, columns, far).min(axis=1, initial=far)
        new = np.minimum(columns, np.where(near, rows[:, None], far).min(axis=0, initial=far))
        if (new == columns).all():
            return rows, columns
        columns = new


def _found(a, b, near: np.ndarray, same: bool) -> pd.DataFrame:
    """``node, links, top`` of two blocks' vectors from their link matrix."""
    if same:
        np.fill_diagonal(near, False)
    row_top, column_top = _components(near)
    linked, met = near.any(axis=1), near.any(axis=0)
    other = np.zeros(int(met.sum()), np.int64) if same else (a.copies @ near)[met]
    return pd.DataFrame(
        {
            "node": np.r_[a.ids[linked], b.ids[met]],
            "links": np.r_[(near @ b.copies)[linked], other],
            "top": np.r_[b.ids[row_top[linked]], b.ids[column_top[met]]],
        }
    )


class _Block:
    """Vectors of one label and cell; of another part's block only the codes are there."""

    def __init__(self, row, dtype: str):
        self.block, self.ids = row.block, np.frombuffer(row.ids, np.int64)
        self.copies = None if row.copies is None else np.frombuffer(row.copies, np.int64)
        self.values = None if row.vectors is None else np.frombuffer(row.vectors, dtype).reshape(len(self.ids), -1)


def _meet(model, dtype: str, least: float):
    """Compares the blocks that a part holds with each other and with the codes of other parts."""
    limit = np.sqrt(2 - 2 * least) + _SLACK

    def meet(batches):
        codes, place, held = model.value, None, []
        width = codes.centres.shape[1]
        for batch in batches:
            for r in batch.itertuples():
                if (r.label, r.part) != place:
                    place, held = (r.label, r.part), []
                new = _Block(r, dtype)
                if new.values is not None:
                    held.append((new, _units(new.values, width).astype(np.float32), r.cell, r.radius))
                code = np.frombuffer(r.codes, np.uint8).reshape(len(new.ids), -1)
                coded = codes.decode(r.cell, code)
                reach = (limit + np.frombuffer(r.errors)) ** 2 - (coded**2).sum(axis=1) - 1
                reach, coded = (reach / -2).astype(np.float32), coded.T.astype(np.float32)
                apart = np.sqrt(((codes.centres - codes.centres[r.cell]) ** 2).sum(axis=1))
                for old, units, cell, radius in held:
                    if apart[cell] > radius + r.radius + limit:
                        continue
                    passed = units @ coded >= reach
                    rows, columns = np.flatnonzero(passed.any(axis=1)), np.flatnonzero(passed.any(axis=0))
                    if not len(rows):
                        continue
                    if new.values is None:
                        yield pd.DataFrame(
                            {
                                "node": 0, "links": 0, "top": 0, "own": [old.block, new.block], "block_a": old.block,
                                "block_b": new.block, "places": [x.astype(np.int32).tobytes() for x in (rows, columns)],
                            }
                        )
                        continue
                    near = np.zeros_like(passed)
                    near[np.ix_(rows, columns)] = _units(old.values[rows]) @ _units(new.values[columns]).T >= least
                    yield _found(old, new, near & passed, old is new).assign(own=-1, block_a=-1, block_b=-1, places=None)

    return meet


def _pick(dtype: str):
    """Cuts out of each block the vectors that passed, for each block they are to be compared with."""

    def pick(batches):
        for batch in batches:
            for r in batch.itertuples():
                block, out = _Block(r, dtype), []
                for a, b, places in zip(r.blocks_a, r.blocks_b, r.places, strict=True):
                    at = np.frombuffer(places, np.int32)
                    out.append((a, b, r.block == a, block.ids[at].tobytes(), block.copies[at].tobytes(), block.values[at].tobytes()))
                yield pd.DataFrame(out, columns=["block_a", "block_b", "first", "ids", "copies", "vectors"])

    return pick


def _compare(dtype: str, least: float):
    def compare(batches):
        one = None
        for batch in batches:
            for r in batch.assign(block=0).itertuples():
                if r.first:
                    one = _Block(r, dtype)
                else:
                    two = _Block(r, dtype)
                    yield _found(one, two, _units(one.values) @ _units(two.values).T >= least, False)

    return compare


def _read(dtype: str):
    """Sound vectors as bytes, with a digest that is equal for equal directions."""

    def read(batches):
        for batch in batches:
            out = []
            for node, label, v in zip(batch["id"], batch["label"], batch["v"], strict=True):
                if v is not None and len(v) and np.isfinite(v := np.asarray(v, dtype)).all() and v.any():
                    same = xxhash.xxh3_128_digest((_units(v[None]) + 0.0).tobytes())
                    out.append((node, len(v), f"{len(v)} {label}", same, v.tobytes()))
            yield pd.DataFrame(out, columns=["id", "size", "label", "same", "vector"])

    return read


def _encode(model, dtype: str):
    def encode(batches):
        for batch in batches:
            out = []
            for _, rows in batch.groupby(batch["vector"].map(len)):
                values = np.frombuffer(b"".join(rows["vector"]), dtype).reshape(len(rows), -1)
                cell, codes, error, away = model.value.encode(_units(values, model.value.centres.shape[1]))
                out.append(rows.drop(columns="same").assign(cell=cell, away=away, codes=[c.tobytes() for c in codes], error=error))
            if out:
                yield pd.concat(out)

    return encode


def _pack(most: int):
    """Blocks of up to ``most`` rows of one label and cell, in the order they come."""

    def pack(batches):
        rows, place = [], None

        def block():
            ids, copies, away, vectors, codes, errors = zip(*rows, strict=True)
            return pd.DataFrame(
                {
                    "label": [place[0]], "cell": [place[1]], "n": [len(ids)], "radius": [max(away)],
                    "ids": [np.array(ids, np.int64).tobytes()], "copies": [np.array(copies, np.int64).tobytes()],
                    "vectors": [b"".join(vectors)], "codes": [b"".join(codes)], "errors": [np.array(errors).tobytes()],
                }
            )

        for batch in batches:
            for r in batch.itertuples():
                if rows and (place != (r.label, r.cell) or len(rows) == most):
                    yield block()
                    rows = []
                place = (r.label, r.cell)
                rows.append((r.node, r.copies, r.away, r.vector, r.codes, r.error))
        if rows:
            yield block()

    return pack


def _different(vectors: DataFrame) -> DataFrame:
    """Each different vector of a label once."""
    return vectors.groupBy("label", "same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )


def _links(vectors: DataFrame, rows: int, longest: int, dtype: str, least: float) -> DataFrame:
    """``node, links, top`` of ``rows`` vectors of up to ``longest`` components with ``id, label, same, vector``."""
    spark = vectors.sparkSession
    some = vectors if rows <= FIT_ROWS else vectors.sample(FIT_ROWS / rows, seed=8)
    sample = np.concatenate([_units(np.frombuffer(r.vector, dtype)[None], longest) for r in some.select("vector").collect()])
    model = spark.sparkContext.broadcast(Codes(sample, rows))
    placed = _different(vectors).mapInPandas(
        _encode(model, dtype),
        "label string, node bigint, copies bigint, vector binary, cell int, away double, codes binary, error double",
    )
    packed = "label string, cell int, n bigint, radius double, ids binary, copies binary, vectors binary, codes binary, errors binary"
    blocks = placed.repartitionByRange("label", "cell", "away").sortWithinPartitions("label", "cell", "away").mapInPandas(_pack(BLOCK_ROWS), packed)
    blocks = saved(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    # Each block's part, from the number of rows before it.
    before = F.sum("n").over(Window.partitionBy("label").orderBy("cell", "block")) - F.col("n")
    parts = blocks.select("label", "block", F.floor(before / max(1, PART_VALUES // longest)).alias("part"))
    parts = saved(parts.withColumn("parts", F.max("part").over(Window.partitionBy("label")) + 1), "vector-parts")
    dealt = blocks.join(parts.drop("label"), "block")
    # Of two parts one holds its vectors and the other sends codes, so that all have as much to do.
    asking = F.expr(
        "filter(sequence(0L, parts - 1), p -> p != part and"
        " (2 * pmod(part - p, parts) < parts or (2 * pmod(part - p, parts) = parts and p < part)))"
    )
    sent = dealt.withColumn("part", F.explode(asking))
    columns = ["label", "part", "block", "cell", "radius", "ids", "codes", "errors"]
    none = [F.lit(None).cast("binary").alias(c) for c in ("copies", "vectors")]
    met = (
        dealt.select(*columns, "copies", "vectors", F.lit(0).alias("sent"))
        .unionByName(sent.select(*columns, *none, F.lit(1).alias("sent")))
        .repartition("label", "part")
        .sortWithinPartitions("label", "part", "sent")
        .mapInPandas(
            _meet(model, dtype, least),
            "node bigint, links bigint, top bigint, own bigint, block_a bigint, block_b bigint, places binary",
        )
    )
    met = saved(met, "vector-links")
    passed = met.where("own >= 0").groupBy(F.col("own").alias("block")).agg(F.collect_list(F.struct("block_a", "block_b", "places")).alias("p"))
    passed = passed.select("block", F.col("p.block_a").alias("blocks_a"), F.col("p.block_b").alias("blocks_b"), F.col("p.places").alias("places"))
    across = (
        blocks.select("block", "ids", "copies", "vectors").join(passed, "block")
        .mapInPandas(_pick(dtype), "block_a bigint, block_b bigint, first boolean, ids binary, copies binary, vectors binary")
        .repartition("block_a", "block_b")
        .sortWithinPartitions("block_a", "block_b", F.desc("first"))
        .mapInPandas(_compare(dtype, least), "node bigint, links bigint, top bigint")
    )
    return met.where("own < 0").select("node", "links", "top").unionByName(saved(across, "vector-links"))


def vector_links(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least: float = COSINE
) -> DataFrame:
    """Per vector ``n_links`` (others at cosine ``least`` or more), ``component_id`` and ``kept`` (one of each component)."""
    spark = embeddings.sparkSession
    single = embeddings.schema[vector_col].dataType.simpleString() == "array<float>"
    dtype = "float32" if single else "float64"
    rows = embeddings.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<float>" if single else "array<double>").alias("v"),
    )
    # Lengths are told apart by label. Zeros make similar lengths equal, so that one pass compares them.
    vectors = rows.where("label is not null").mapInPandas(_read(dtype), "id bigint, size int, label string, same binary, vector binary")
    vectors = vectors.withColumn("width", F.ceil(F.log2("size")))
    units = saved(vectors.drop("vector"), "unit-vectors")
    found = spark.createDataFrame([], "node bigint, links bigint, top bigint")
    for width, longest, count in sorted(units.groupBy("width").agg(F.max("size"), F.count("*")).collect()):
        found = found.unionByName(_links(vectors.where(F.col("width") == width), count, longest, dtype, least))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("top").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_text = (
        units.groupBy("label", "same").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .join(counts, "node", "left")
        .join(components, "node", "left")
        .select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    linked = units.select("id", "label", "same").join(per_text, ["label", "same"]).select("id", "n_links", "component_id")
    alone = rows.select("id").join(linked.select("id").distinct(), "id", "left_anti")
    result = linked.unionByName(alone.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
