"""Documents that leak benchmark questions, also with other numbers or names.

Texts become templates: numbers, names and units turn into typed placeholders,
marks are dropped and words compared in lower case. Documents and benchmark
meet on hashes of template windows. Where the words of a window match, the
values behind its placeholders are compared. One window with the same values is
a leak, whatever was changed around it. With other values, equal ones of the
question must be equal in the document too, so the same question with new
parameters is caught and a mere likeness is not; different ones may become equal.

A name is a capitalised word that does not start a sentence or line; adjacent
numbers, and adjacent names, are one. A window needs a minimum of plain words.

Letter case tells names apart, so a copy in capitals or in lower case has another
template. Windows of the words themselves, compared in lower case and without
placeholders, are therefore looked up too; one that both sides hold is a leak.
Benchmark items shorter than a window are one window. Items without any window
of enough plain words, such as short questions or lists of numbers, match where
all their words, numbers included, stand in a row in a document. Null and empty
texts on either side match nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerlens.llm.words import KIND, mixed, run_starts, word_hashes

WINDOW = 13
PLAIN_WORDS = 8
#: Benchmark windows held by a task at once, about; a larger benchmark takes several passes over whole items.
PASS_WINDOWS = 1_000_000
#: Units of measure and currency that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr ms hz khz mhz ghz w kw mw v a j kj cal kcal "
    "pa bar psi k c f b kb mb gb tb percent dollars euros pounds cents metres meters kilometres kilometers "
    "miles feet inches grams kilograms litres liters seconds minutes hours days weeks months years degrees"
)
_UNITS = np.sort(word_hashes(UNITS))
# A sentence ends at one of these marks or at a line end.
_BREAKS = np.isin(np.arange(256), np.frombuffer(b".!?:|\n", np.uint8))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))


def template(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template symbols of ``text``, and the hashed value behind each (0 for plain words).

    Then the hashes of all words as they stand, and which of them are numbers.
    """
    hashes, data = word_hashes(text, marks=True), np.frombuffer(text.encode(), np.uint8)
    low = np.frombuffer(text.lower().encode(), np.uint8)
    if len(low) != len(data):  # letters that change size with their case: none counts as capital
        data = low
    if not len(hashes):
        return hashes, hashes, hashes, np.zeros(0, bool)
    kind = KIND[data]
    heads = np.flatnonzero(run_starts(kind))
    kind = kind[heads]
    breaks = np.cumsum(np.logical_or.reduceat(_BREAKS[data], heads))
    word = np.flatnonzero(kind == 1)
    if not len(word):
        return hashes[:0], hashes[:0], hashes[:0], np.zeros(0, bool)
    hashes, first = hashes[(kind == 1)[kind > 0]], data[heads[word]]
    second = data[np.minimum(heads[word] + 1, len(data) - 1)]
    number = (first >= 48) & (first <= 57)
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second <= 0x9E))
    opening = run_starts(breaks[word])
    measured = np.flatnonzero(number[:-1]) + 1
    symbols = hashes.copy()
    symbols[capital & ~opening] = _NAME
    symbols[measured[np.isin(hashes[measured], _UNITS)]] = _UNIT
    symbols[number] = _NUMBER
    slot = symbols <= _UNIT
    starts = np.flatnonzero(run_starts(symbols) | ~slot)
    slots = np.flatnonzero(slot)
    place = slots - starts[np.searchsorted(starts, slots, side="right") - 1]
    values = np.zeros(len(symbols), np.uint64)
    values[slots] = mixed(hashes[slots] + place.astype(np.uint64))
    return symbols[starts], np.add.reduceat(values, starts), hashes, number


def window_sums(values: np.ndarray, size: int) -> np.ndarray:
    """The sum of each ``size`` values in a row."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums[size:] - sums[: len(sums) - size] if size < len(sums) else sums[:0]


def window_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` symbols in a row."""
    # Each symbol times a power of its place; the inverse power makes windows comparable.
    sums = window_sums(symbols * np.cumprod(np.full(len(symbols), _BASE)), size)
    return mixed(sums * np.cumprod(np.full(len(sums), _INVERSE)))


def consistent(asked: np.ndarray, found: np.ndarray) -> bool:
    """Whether each value asked for always has the same value found in its place."""
    return len(set(zip(asked.tolist(), found.tolist(), strict=True))) == len(set(asked.tolist()))


def _benchmark_windows(batches):
    for batch in batches:
        rows = []
        for item, text in zip(batch["item"], batch["text"], strict=True):
            symbols, values, words, numbers = template(text)
            before = len(rows)
            for exact, row, plain in ((False, symbols, symbols > _UNIT), (True, words, ~numbers)):
                size = min(WINDOW, len(row))
                hashes = window_hashes(row, size).view(np.int64)
                for i in np.flatnonzero(window_sums(plain.astype(np.int64), size) >= PLAIN_WORDS).tolist():
                    rows.append((hashes[i], exact, size, item, *((0, b"") if exact else (i, values[i : i + size].tobytes()))))
            if len(rows) == before and len(words):
                size = min(WINDOW, len(words))
                rows.append((window_hashes(words[:size], size).view(np.int64)[0], True, size, item, 0, words[size:].tobytes()))
        yield pd.DataFrame(rows, columns=["window", "exact", "size", "item", "at", "slots"])


def _finder(shared: Broadcast) -> Callable[[Column], Column]:
    """Finds the items whose windows, by kind, size and hash, ``shared`` holds."""

    @F.pandas_udf("array<bigint>")
    def find(texts: pd.Series) -> pd.Series:
        # Most windows are ruled out by 20 bits of their hash.
        rough = {kind: np.zeros(1 << 20, bool) for kind in shared.value}
        for kind, known in shared.value.items():
            rough[kind][np.array(list(known), np.int64) & 0xFFFFF] = True
        out = []
        for text in texts:
            symbols, values, words, _ = template(text)
            met, leaked = defaultdict(list), set()
            for (exact, size), known in shared.value.items():
                hashes = window_hashes(words if exact else symbols, size).view(np.int64)
                for at in np.flatnonzero(rough[exact, size][hashes & 0xFFFFF]).tolist():
                    for item, place, slots in known.get(int(hashes[at]), ()):
                        if exact:
                            # A long item that is found only as a whole goes on after the window.
                            if words[at + size : at + size + len(slots) // 8].tobytes() == slots:
                                leaked.add(item)
                            continue
                        asked, own = np.frombuffer(slots, np.uint64), values[at : at + size]
                        if (asked == own).all():
                            leaked.add(item)
                        else:
                            met[item, at - place].append((asked, own))
            # Windows with other values that lie alike in item and document must agree together.
            leaked |= {item for (item, _), pairs in met.items() if consistent(*map(np.concatenate, zip(*pairs, strict=True)))}
            out.append(sorted(leaked))
        return pd.Series(out)

    return find


def leaked_items(
    documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """``documents`` with ``leaked_items``, the sorted ids of benchmark items found in each."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).alias("text")).dropna()
    windows = items.mapInPandas(_benchmark_windows, "window bigint, exact boolean, size int, item bigint, at int, slots binary").distinct()
    passes = -(-windows.count() // PASS_WINDOWS) or 1
    out = documents.withColumn("leaked_items", F.array().cast("array<bigint>"))
    for turn in range(passes):
        index: dict[tuple[bool, int], dict[int, list[tuple[int, int, bytes]]]] = defaultdict(lambda: defaultdict(list))
        for r in windows.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == turn).toLocalIterator():
            index[r["exact"], r["size"]][r["window"]].append((r["item"], r["at"], bytes(r["slots"])))
        shared = spark.sparkContext.broadcast({kind: dict(found) for kind, found in index.items()})
        found = _finder(shared)(F.coalesce(F.col(text_col), F.lit("")))
        out = out.withColumn("leaked_items", found if passes == 1 else F.array_union("leaked_items", found))
    return out if passes == 1 else out.withColumn("leaked_items", F.sort_array("leaked_items"))
