"""Near-duplicate documents by order-sensitive min-hashing.

Each text is sketched over its occurrence-labelled five-word shingles: every
hash function keeps several smallest ones *in text order*, so two texts share
a sketch value only if they share those shingles in the same order. Texts that
share one are candidates and are verified by a banded alignment of their
shingles, which counts those that both hold in the same order.

Identical texts are one text from the start. Members of a group of candidates
are first told apart by small signatures, and only the most similar text before
each one is passed on for verification, so that a family of any size needs few
pairs. Groups that still hold several classes then compare all likely partners
of different classes, inside the task that holds the group: only links that join
two classes leave it, never the pairs that failed. No group is capped: large ones
are split into blocks over many tasks, and members of a group's largest class are
not compared with each other again.

Sketches of several shingles can miss short texts, which have few. Those are
candidates as soon as they share one of their rarest shingles, as many of them
as makes sure that no similar pair is missed.

Words are split at white space and compared in lower case. Null and empty
texts are alike. Texts of under five words are one shingle: they only match
the same words. Repeated rows are copies of each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.llm.words import mixed, run_starts, shingles, word_hashes
from answerlens.operators.components import connected_components
from answerlens.plans.joins import possible_matches
from answerlens.storage import saved

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair of longer texts shares none of the 24 values about once in 1,200 times.
SKETCHES = 24
KEPT = 6
#: Texts of up to so many shingles also meet others on single shingles.
SHORT = 30
#: Bytes of a signature.
RANGES = 128
#: Members of a group of candidates that one task compares others with.
BLOCK = 8192
#: Shingles that one task holds of them at most, unless a single text has more.
BLOCK_SHINGLES = 4_000_000
_SEEDS = np.random.default_rng(4).integers(1, 2**63, (SKETCHES, 1), dtype=np.uint64)


def _places(ordered: np.ndarray) -> np.ndarray:
    """For each of some ordered values, how many equal ones come before it."""
    at = np.arange(len(ordered))
    return at - np.maximum.accumulate(np.where(run_starts(ordered), at, 0))


def occurrences(found: np.ndarray) -> np.ndarray:
    """Shingle hashes changed by how often the same one came before, so that all differ."""
    order = np.argsort(found, kind="stable")
    nth = np.empty(len(found), np.uint64)
    nth[order] = _places(found[order]).astype(np.uint64)
    return found + nth * np.uint64(0xA24BAED4963EE407)


def order_sketches(found: np.ndarray) -> np.ndarray:
    """The sketch values of a text from its shingle hashes in text order."""
    if not len(found):
        return np.zeros(SKETCHES, np.int64)
    labelled = occurrences(found)
    keep = min(KEPT, len(found))
    values = np.empty(SKETCHES, np.uint64)
    for some in range(0, SKETCHES, 8):  # a very long text takes eight hashes at a time
        hashed = (labelled ^ _SEEDS[some : some + 8]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(32)
        least = np.sort(np.argpartition(hashed, keep - 1, axis=1)[:, :keep], axis=1)
        joined = np.zeros(len(hashed), np.uint64)
        for column in least.T:
            joined = mixed(joined * np.uint64(31) + labelled[column])
        values[some : some + 8] = joined
    return values.view(np.int64)


def signature(found: np.ndarray) -> np.ndarray:
    """One byte per range of hash values: that of the smallest shingle hash in it, 0 if there is none."""
    out = np.zeros(RANGES, np.uint8)
    hashes = np.sort(mixed(occurrences(found)))
    ranges = (hashes >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]][: len(hashes)])
    out[ranges[first]] = hashes[first] % np.uint64(255) + np.uint64(1)
    return out


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"], strict=True):
            words = word_hashes(text)
            found = shingles(words)
            # A similar partner of a short text may be that much longer.
            short = occurrences(found if len(found) <= SHORT / SIMILARITY else found[:0]).view(np.int64)
            rows.append((doc, xxhash.xxh3_128_digest(words.tobytes()), len(found), order_sketches(found), short, signature(found).tobytes()))
        yield pd.DataFrame(rows, columns=["doc", "same", "size", "keys", "short", "signature"])


def _rarest_shingles(sketches: DataFrame) -> DataFrame:
    """``doc, size, nth, key``: the rarest shingles of short texts, of which similar texts share at least one."""
    each = sketches.select("doc", "size", F.explode("short").alias("key"))
    shared = each.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    held = each.join(shared, "key").groupBy("doc", "size").agg(F.array_sort(F.collect_list(F.struct("n", "key"))).alias("held"))
    # One more than a similar text may lack; those that no other text has come first and need no look.
    needed = F.floor((1 - SIMILARITY) * F.col("size") + 1e-9) + 1 - (F.col("size") - F.size("held"))
    rarest = F.slice("held", F.lit(1), F.greatest(needed, F.lit(0)).cast("int"))
    return held.select("doc", "size", F.lit(SKETCHES).alias("nth"), F.explode(rarest.getField("key")).alias("key"))


def _likely(signs: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which signatures may belong to texts similar to that of ``own``, and how unlike each is."""
    unlike = (signs != own).sum(axis=1)
    filled = ((signs > 0) | (own > 0)).sum(axis=1)
    # Four standard deviations beyond what texts of the least similarity differ by.
    likely = unlike <= (1 - SIMILARITY) * filled + 4 * np.sqrt(SIMILARITY * (1 - SIMILARITY) * filled)
    return likely, unlike / np.maximum(filled, 1)


def _most_likely_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs each text of a block with the most similar one before it."""
    block, size = None, 0
    docs, signs = np.empty(0, np.int64), np.empty((0, RANGES), np.uint8)
    for batch in batches:
        pairs = []
        for nth, key, part, doc, sign in zip(*(batch[c] for c in ("nth", "key", "block", "doc", "signature")), strict=True):
            if (nth, key, part) != block:
                block, size = (nth, key, part), 0
            own = np.frombuffer(sign, np.uint8)
            likely, unlike = _likely(signs[:size], own)
            if likely.any():
                other = int(docs[np.where(likely, unlike, np.inf).argmin()])
                pairs.append((max(doc, other), min(doc, other)))
            if size == len(docs):
                more = max(64, size)
                docs = np.append(docs, np.zeros(more, np.int64))
                signs = np.concatenate((signs, np.zeros((more, RANGES), np.uint8)))
            docs[size], signs[size] = doc, own
            size += 1
        yield pd.DataFrame(pairs, columns=["a", "b"])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shared share of two texts' occurrence-labelled shingles that align in the same order.

    Only shingles in a band around the diagonal can align: texts of at least
    ``least`` similarity drift no further apart.
    """
    total = len(a) + len(b)
    if not total:
        return 1.0
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= total * (1 - least) / (1 + least) + 1
    if near.sum() < least / (1 + least) * total - 1e-6:  # exactly ``least`` is enough, whatever the rounding
        return 0.0
    places = at_b[near][np.argsort(at_a[near])]
    aligned = len(places)
    if (np.diff(places) < 0).any():
        # The longest rising row of places: ends[n] is the smallest end of one of n + 1.
        ends: list[int] = []
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    return aligned / (total - aligned)


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    leader, known = None, None
    for batch in batches:
        rows = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"], strict=True):
            if b != leader:
                leader, known = b, occurrences(shingles(word_hashes(text_b)))
            rows.append((a, b, aligned_similarity(occurrences(shingles(word_hashes(text_a))), known)))
        yield pd.DataFrame(rows, columns=["a", "b", "similarity"])


class _Held:
    """Texts of one block that others are compared with, and the classes they are in so far."""

    def __init__(self) -> None:
        self.docs: list[int] = []
        self.found: list[np.ndarray] = []
        self.signs: list[np.ndarray] = []
        self.classes: list[int] | np.ndarray = []
        self.joined: dict[int, int] = {}

    def add(self, doc: int, own_class: int, sign: np.ndarray, found: np.ndarray) -> None:
        self.docs.append(doc)
        self.found.append(found)
        self.signs.append(sign)
        self.classes.append(own_class)

    def links(self, doc: int, own_class: int, sign: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int]]:
        """One link of ``doc`` to each other class that holds a similar text; these classes are one from then on."""
        if isinstance(self.signs, list):
            self.signs, self.classes = np.array(self.signs), np.array(self.classes)
        own = self.joined.get(own_class, own_class)
        others = np.flatnonzero(self.classes != own)
        if not len(others) or not len(found):
            return
        likely, unlike = _likely(self.signs[others], sign)
        near = others[likely][np.argsort(unlike[likely], kind="stable")]
        if not len(near):
            return
        # Shared shingles of all of them at once: only texts that share enough need an alignment.
        ordered, sizes = np.sort(found), np.array([len(self.found[i]) for i in near])
        every = np.concatenate([self.found[i] for i in near])
        shared = np.r_[0, np.cumsum(ordered[np.minimum(np.searchsorted(ordered, every), len(ordered) - 1)] == every)]
        ends = np.cumsum(sizes)
        shared = shared[ends] - shared[ends - sizes]
        for i in near[shared >= SIMILARITY * (sizes + len(found) - shared) - 1e-6]:
            if self.classes[i] != own and aligned_similarity(found, self.found[i]) >= SIMILARITY:
                yield max(doc, self.docs[i]), min(doc, self.docs[i])
                old = int(self.classes[i])
                self.classes[self.classes == old] = own
                self.joined.update({c: own for c, now in self.joined.items() if now == old})
                self.joined[old] = own


def _joining_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join the classes of a block: fewer than it has classes, however many pairs are compared."""
    block, held = None, _Held()
    for batch in batches:
        links = []
        columns = (batch[c] for c in ("nth", "key", "block", "doc", "class", "signature", "found", "asks"))
        for nth, key, part, doc, own_class, sign, found, asks in zip(*columns, strict=True):
            if (nth, key, part) != block:
                block, held = (nth, key, part), _Held()
            text = doc, own_class, np.frombuffer(sign, np.uint8), np.frombuffer(found, np.uint64)
            if asks:
                links.extend(held.links(*text))
            else:
                held.add(*text)
        yield pd.DataFrame(links, columns=["a", "b"])


def _shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [occurrences(shingles(word_hashes(text))).tobytes() for text in batch["text"]]
        yield pd.DataFrame({"doc": batch["doc"], "found": found})


def _first_blocks(groups: DataFrame) -> DataFrame:
    """All members of each group in one block; those of a large group in one of each of two ways to split it."""
    parts = F.ceil(F.col("n") / BLOCK)
    split = F.array(F.pmod(F.xxhash64("doc"), parts), parts + F.pmod(F.xxhash64("doc", F.lit(1)), parts))
    block = F.explode(F.when(parts > 1, split).otherwise(F.array(F.lit(0).cast("bigint"))))
    return groups.select("nth", "key", block.alias("block"), "doc")


def _open_blocks(groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Groups of several classes: members outside the largest class ask in every block, all are held in one."""
    known = classes.select(F.col("node").alias("doc"), "component")
    classed = groups.join(known, "doc", "left").select("nth", "key", "size", "doc", F.coalesce("component", "doc").alias("class"))
    sizes = classed.groupBy("nth", "key", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    mixed_groups = sizes.groupBy("nth", "key").agg(
        F.max(F.struct("n", "class")).alias("largest"), F.count("*").alias("kinds"),
        F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).alias("parts"),
    )
    members = classed.drop("size").join(mixed_groups.where("kinds > 1"), ["nth", "key"])
    held = members.withColumn("block", F.pmod(F.xxhash64("doc"), "parts"))
    asking = members.where("class != largest.class").withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    columns = ["nth", "key", "block", "doc", "class"]
    return held.select(*columns, F.lit(False).alias("asks")).unionByName(asking.select(*columns, F.lit(True).alias("asks")))


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, with their similarity."""
    return (
        pairs.join(texts.select(F.col("doc").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc").alias("b"), F.col("text").alias("text_b")), "b")
        .sortWithinPartitions("b")
        .mapInPandas(_verify, "a bigint, b bigint, similarity double")
        .where(F.col("similarity") >= SIMILARITY)
    )


def near_duplicate_classes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node, component`` of different texts that verified links join; texts without a link are not listed."""
    keyed = sketches.select("doc", "size", F.posexplode("keys").alias("nth", "key")).unionByName(_rarest_shingles(sketches))
    keyed = saved(keyed, "duplicate-keys")
    shared = keyed.groupBy("nth", "key").agg(F.count("*").alias("n")).where("n > 1")
    groups = saved(keyed.join(shared, ["nth", "key"]), "duplicate-groups")
    weights = groups.groupBy("doc").agg(F.sum("n").alias("weight"))
    weights = saved(weights.join(sketches.select("doc", "signature"), "doc"), "duplicate-signatures")
    # Texts are most of the data: those without a candidate are left behind before any join.
    texts = saved(possible_matches(texts, weights, "doc"), "duplicate-texts")

    pairs = (
        _first_blocks(groups).join(weights, "doc")
        .repartition("nth", "key", "block")
        .sortWithinPartitions("nth", "key", "block", F.desc("weight"), "doc")
        .drop("weight")
        .mapInPandas(_most_likely_pairs, "a bigint, b bigint")
    )
    links = saved(_verified(saved(pairs.distinct(), "duplicate-pairs"), texts), "duplicate-links").select("a", "b")

    blocks = saved(_open_blocks(groups, connected_components(links)), "duplicate-blocks")
    found = texts.join(blocks.select("doc").distinct(), "doc").select("doc", "text").mapInPandas(_shingled, "doc bigint, found binary")
    joining = (
        blocks.join(saved(found, "duplicate-shingles"), "doc")
        .join(weights.drop("weight"), "doc")
        .repartition("nth", "key", "block")
        .sortWithinPartitions("nth", "key", "block", "asks", "doc")
        .mapInPandas(_joining_links, "a bigint, b bigint")
    )
    return connected_components(links.unionByName(saved(joining, "duplicate-links")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its near-duplicate class: ``class_id`` (smallest id in it) and ``keep`` for that one."""
    docs = documents.select(
        F.col(id_col).cast("bigint").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    sketches = saved(docs.mapInPandas(_sketch, "doc bigint, same binary, size bigint, keys array<bigint>, short array<bigint>, signature binary"), "sketches")
    same = sketches.groupBy("same").agg(F.min(F.struct("doc", "size", "keys", "short", "signature")).alias("first"))
    firsts = saved(same.select("first.*"), "different-texts")
    classes = near_duplicate_classes(docs, firsts)
    members = sketches.select("doc", "same").join(same.select("same", F.col("first.doc").alias("node")), "same")
    class_id = F.coalesce("component", "node")
    return members.join(classes, "node", "left").select(
        F.col("doc").alias(id_col), class_id.alias("class_id"), (F.col("doc") == class_id).alias("keep")
    )
