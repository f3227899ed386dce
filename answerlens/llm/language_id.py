"""Language of a text, word by word, backing off to character n-grams.

Training counts words per language. A word seen in training scores its log
frequency in each language; an unseen word is scored by its character n-grams,
the longest length first of which any was seen. The language with the highest
sum wins, the first in alphabetical order of equals, and the score is its
share of the likelihoods.

Training may use a bounded sample of labelled rows; every text is predicted
whole. Null texts and texts without a letter are ``und`` with score 0. Training
rows with null text or language are not used.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows used at most for training.
TRAIN_ROWS = 20_000
#: Only words seen this often are known; the others still teach their n-grams.
KNOWN_FROM = 3
LONGEST_GRAM = 5
_LETTERS = re.compile(r"[^\W\d_]+")
#: Unseen words remembered per Python worker.
_REMEMBERED = 300_000


def _count_words(batches):
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts: dict[str, int] = {}
            for text in texts:
                for word in _LETTERS.findall(text.lower()):
                    counts[word] = counts.get(word, 0) + 1
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def _count_grams(batches):
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            counts: dict[str, int] = {}
            for word, n in zip(rows["word"], rows["n"], strict=True):
                for gram in grams(word, LONGEST_GRAM, 1):
                    counts[gram] = counts.get(gram, 0) + n
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def grams(word: str, longest: int, shortest: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for n in range(longest, shortest - 1, -1) for i in range(len(marked) - n + 1)]


def _log_frequencies(counts: DataFrame, langs: list[str]) -> dict[str, tuple[float, ...]]:
    rows = counts.groupBy("word").pivot("lang", langs).sum("n").toPandas()
    seen = rows[langs].fillna(0).to_numpy(float)
    logs = np.log((seen + 0.5) / (seen.sum(axis=0) + 0.5 * len(seen) + 1))
    return dict(zip(rows["word"], map(tuple, logs), strict=True))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> tuple:
    """``(languages, words, n-grams)`` with log frequencies from at most TRAIN_ROWS labelled rows."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.dropna(subset=["text", "lang"])
    ids = rows.select("id", F.xxhash64("id").alias("order")).orderBy("order", "id").limit(TRAIN_ROWS).agg(F.max("order"))
    last = ids.first()[0]
    rows = rows.where(F.xxhash64("id") <= (last if last is not None else 0)).select("lang", "text")
    words = rows.mapInPandas(_count_words, "lang string, word string, n bigint").groupBy("lang", "word")
    words = words.agg(F.sum("n").alias("n")).persist()
    langs = sorted(r["lang"] for r in words.select("lang").distinct().collect())
    if not langs:
        return [], {}, {}
    found = words.mapInPandas(_count_grams, "lang string, word string, n bigint").groupBy("lang", "word")
    found = found.agg(F.sum("n").alias("n")).where(F.col("n") >= KNOWN_FROM)
    model = langs, _log_frequencies(words.where(F.col("n") >= KNOWN_FROM), langs), _log_frequencies(found, langs)
    words.unpersist()
    return model


class _Scores(dict):
    """Log frequencies by word, worked out for unseen words when they come up."""

    def __init__(self, words: dict, known_grams: dict, languages: int):
        super().__init__(words)
        self._grams, self._nothing, self._new = known_grams, (0.0,) * languages, []

    def __missing__(self, word: str) -> tuple[float, ...]:
        score = self._nothing
        for n in range(LONGEST_GRAM, 0, -1):
            if seen := [self._grams[g] for g in grams(word, n, n) if g in self._grams]:
                score = tuple(sum(column) / len(seen) for column in zip(*seen, strict=True))
                break
        if len(self._new) >= _REMEMBERED:
            for old in self._new:
                del self[old]
            self._new = []
        self._new.append(word)
        self[word] = score
        return score


@lru_cache(maxsize=1)
def _scores(model: Broadcast) -> _Scores:
    langs, words, known_grams = model.value
    return _Scores(words, known_grams, len(langs))


def predict(documents: DataFrame, model: tuple, text_col: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        langs, scores, out = shared.value[0], _scores(shared), []
        for text in texts:
            # Signs such as ½ or ² count as word characters, but are no letters.
            words = _LETTERS.findall(text.lower()) if text and any(map(str.isalpha, text)) else []
            if not words or not langs:
                out.append(("und", 0.0))
                continue
            sums = np.array([scores[w] for w in words]).sum(axis=0)
            best = int(np.argmax(sums))
            out.append((langs[best], float(1 / np.exp(sums - sums[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return documents.withColumn("_guess", guess(text_col)).select(*documents.columns, "_guess.*")
