"""Selection of documents that look like a labelled target, by importance resampling.

Two generative models of hashed word n-grams are fitted, one on texts labelled
as wanted and one on all texts as they come, labelled or not. The log importance
weight of a document sums, over its distinct n-grams, how much rarer each is in
the target; n-grams that are about as common there, or too rare to tell, count
nothing. Unremarkable documents thus weigh 1 whatever their length and
language, and a few telling words are enough to lower a long document.

Documents are then drawn without replacement by Gumbel top-k. ``k`` is how many
documents weigh at least as much as the cut that best separates the labelled
rows; a low temperature keeps the draw close to the order of the weights.

Null texts count as empty and weigh 1, as does everything when there are no
labels. Label rows with nulls, or without a document, are not used; repeated
rows of a document are drawn together.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.llm.words import mixed, word_hashes
from answerlens.storage import saved

#: Labelled rows used at most for the target and the cut; more hardly change word frequencies.
FIT_ROWS = 50_000
TEMPERATURE = 0.05
#: Two tables of buckets; an n-gram counts only if it lacks in both, so one that
#: shares a bucket with a telling one is not blamed for it.
_TABLE = 1 << 19
BUCKETS = 2 * _TABLE
#: An n-gram's lack in the target must be less likely than exp(-10) by chance.
_SURE = 10.0


def gram_buckets(text: str) -> np.ndarray:
    """The two buckets (rows) of each distinct word and word pair of the text.

    Runs of symbols are words. Two more features tell whether most
    words repeat the one, or the second, before them.
    """
    words = word_hashes(text, marks=True)
    again = [int(2 * (words[n:] == words[:-n]).mean()) if len(words) > 10 else 0 for n in (1, 2)]
    echoes = mixed(np.array([1 + again[0], 101 + again[1]], np.uint64)) if len(words) else words
    found = np.unique(np.concatenate((words, mixed(words[:-1] * np.uint64(31) + words[1:]), echoes)))
    mask = np.uint64(_TABLE - 1)
    return np.stack((found & mask, ((found >> np.uint64(40)) & mask) + np.uint64(_TABLE))).astype(np.int64)


def weight(text: str, ratios: np.ndarray) -> float:
    """Log importance weight of a text, from the log ratio of each bucket."""
    return float(ratios[gram_buckets(text)].max(axis=0, initial=-np.inf).sum())


def _count(batches):
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            for buckets in gram_buckets(text):
                np.add.at(raw, buckets, 1)
                if wanted:
                    np.add.at(target, buckets, 1)
    seen = np.flatnonzero(raw)
    yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "target": target[seen]})


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw frequency per n-gram, zero where the target has no clear lack of it."""
    if not target.sum():
        return np.zeros(len(raw), np.float32)
    share = min(target.sum() / raw.sum(), 1 - 1e-9)
    part = target / np.maximum(raw, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = raw * (np.nan_to_num(part * np.log(part / share)) + np.nan_to_num((1 - part) * np.log((1 - part) / (1 - share))))
    ratio = np.log((target + share) / (raw * share + share))
    return np.where((surprise > _SURE) & (ratio < -1), ratio, 0).astype(np.float32)


def importance_weights(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with ``log_weight`` (at most 0) and ``wanted`` (the label, null if not used).

    ``labels`` has the id column and ``quality`` and ``toxic``, 0 or 1; wanted
    are documents of quality 1 that are not toxic.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("wanted"))
    # At most FIT_ROWS narrow rows, so they can go to every executor.
    known = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(FIT_ROWS))
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = documents.join(known, F.col(id_col) == F.col("_id"), "left").drop("_id")
    fit = joined.select(text.alias("text"), F.coalesce("wanted", F.lit(False)).alias("wanted"))
    counts = fit.mapInPandas(_count, "bucket bigint, raw bigint, target bigint").groupBy("bucket")
    counts = counts.agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()  # BUCKETS rows at most
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for total, name in ((raw, "raw"), (target, "target")):
        total[counts["bucket"].to_numpy()] = counts[name].to_numpy()
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(raw, target))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([weight(t, ratios.value) for t in texts], dtype="float64")

    return joined.withColumn("log_weight", weigh(text))


def _best_cut(weights: np.ndarray, wanted: np.ndarray) -> float:
    """The weight from which on keeping documents errs least, each kind of error by its share."""
    if wanted.all() or not wanted.any():
        return -np.inf
    order = np.argsort(-weights, kind="stable")
    weights, wanted = weights[order], wanted[order]
    gain = np.cumsum(wanted) / wanted.sum() - np.cumsum(~wanted) / (~wanted).sum()
    last = np.r_[weights[1:] != weights[:-1], True]
    return float(weights[last][np.argmax(gain[last])])


def _kth_largest(keys: DataFrame, column: str, k: int) -> float:
    """The k-th largest value, narrowed down by histograms of a fixed size."""
    low, high = keys.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / 1000
        if low + step == low:
            break
        bins = F.least(F.floor((F.col(column) - low) / step), F.lit(999))
        found = keys.where(F.col(column).between(low, high)).groupBy(bins.alias("bin"))
        for r in found.agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).orderBy(F.desc("bin")).collect():
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


def resample(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1) -> DataFrame:
    """``documents`` with ``log_weight`` and ``keep``, true for the documents drawn."""
    weighted = saved(importance_weights(documents, labels, id_col, text_col), "importance-weights")
    rows = weighted.where("wanted is not null").select("log_weight", "wanted").toPandas()  # FIT_ROWS ids at most
    cut = _best_cut(rows["log_weight"].to_numpy(float), rows["wanted"].to_numpy(bool))
    k = weighted.where(F.col("log_weight") >= cut).count()
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 0.5) / float(1 << 53)
    drawn = weighted.withColumn("_key", F.col("log_weight") / TEMPERATURE - F.log(-F.log(even)))
    least = _kth_largest(drawn, "_key", k) if k else float("inf")
    return drawn.withColumn("keep", F.col("_key") >= least).drop("_key", "wanted")
