"""Words that differ by one letter, and the common spelling behind each rare one.

Words are runs of letters, counted over all texts. Pairs one edit apart are
found by asymmetric chunks: one edit leaves a half of a word whole, and of the
other half again a half. So a word offers what is left without each of its
quarters, every other word its pieces at the places to which a single edit
moves them; at least one of them meets, and candidates are then verified.

Texts that are null, empty or without letters give no words; repeated
documents count each time, and words of equal count are ordered by code point.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.storage import saved

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as common as a word its form has to be.
FORM_RATIO = 10
#: Words a task counts before it passes the counts on.
COUNTED_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.lower() if text.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n``: words of at least seven letters and how often all texts hold them, if twice or more."""
    words = re.compile(f"[{LETTERS}]{{{MIN_LETTERS},}}")
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counted.update(words.findall(lower_ascii(text)))
            if len(counted) >= COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counted), "n": list(counted.values())}, schema)
                counted = Counter()
        yield pa.RecordBatch.from_pydict({"word": list(counted), "n": list(counted.values())}, schema)

    return (
        documents.select("text")
        .where("text is not null")
        .mapInArrow(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= MIN_COUNT)
    )


def _without_quarter(word: str, part: str, longer: str) -> str:
    """SQL: ``word`` without one of the quarters of a word that has ``longer`` letters less."""
    size = f"(length({word}) - {longer})"
    return f"concat(left({word}, {size} * {part} div 4), substr({word}, {size} * ({part} + 1) div 4 + {longer} + 1))"


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every word with every other that is exactly one edit away."""
    quarters = "explode(array(0, 1, 2, 3)) as part"
    chunks = words.selectExpr("word", "n", quarters).selectExpr(
        "*", "length(word) as size", f"{_without_quarter('word', 'part', '0')} as kept"
    )
    # A word one edit away has up to one letter more or less, which moves what comes after the edit.
    grams = (
        words.selectExpr("word as near", "n as near_n", "explode(array(-1, 0, 1)) as longer")
        .selectExpr("*", quarters)
        .selectExpr("*", "length(near) - longer as size", f"{_without_quarter('near', 'part', 'longer')} as kept")
    )
    # An edit between two quarters, or within equal letters, spares either: the first one counts.
    before = (_without_quarter("word", "(part - 1)", "0"), _without_quarter("near", "(part - 1)", "longer"))
    return (
        chunks.join(grams, ["size", "part", "kept"])
        .where(f"word != near and levenshtein(word, near, 1) = 1 and (part = 0 or {before[0]} != {before[1]})")
        .select("word", "n", "near", "near_n")
    )


def spelling_groups(words: DataFrame) -> DataFrame:
    """Per word of ``word, n``: its form, the root that forms lead to, and how many words are near.

    The form is the most frequent near word, if at least ten times as frequent.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    found = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common = F.col("best.n") * -1 >= F.col("n") * FORM_RATIO
    grouped = saved(
        words.join(found, "word", "left").select(
            "word",
            F.when(common, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(common, -F.col("best.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    # Each step doubles the distance followed; counts grow tenfold from form to form, so there are few.
    steps = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    top = grouped.agg(F.max("n")).first()[0] or 0
    for _ in range(math.ceil(math.log2(max(2, math.log(max(top, 1), FORM_RATIO) + 1)))):
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return grouped.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """The words of ``documents`` with their forms, see ``spelling_groups``."""
    return spelling_groups(saved(word_counts(documents), "words"))
