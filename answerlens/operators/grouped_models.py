"""Many acceptance models at once: one logistic regression per group of rows.

All models take each Newton step together. Tasks sum up gradient and
information matrix of every model they hold rows of, the sums of a model (one
per task) meet in one small row, and solving it gives its next coefficients.
So no model's rows need to fit a task, and the number of jobs does not depend
on the number of models. Models that have converged, or can't, drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import MODEL_FEATURES
from answerlens.storage import saved

MAX_STEPS = 60
#: Mean p * (1 - p) along some direction, relative to the inputs' spread, below which that direction is separated.
CERTAIN = 1e-8
SCORE_BINS = 65_536

_STATE = "model string, beta array<double>, step array<double>, loss double, spread array<double>, status string"


def standardised(rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """``rows`` with ``z``: inputs scaled by their model's training rows; a constant input is 0 throughout.

    Needs ``model, label, is_train`` and the columns ``features``. Models whose
    training rows hold one label only are left out.
    """
    varies = {c: F.min(c) < F.max(c) for c in features}
    moments = rows.where("is_train").groupBy("model").agg(
        (F.min("label") < F.max("label")).alias("_both"),
        F.array(*[F.avg(c) for c in features]).alias("_mean"),
        F.array(*[F.when(varies[c], F.stddev_samp(c)) for c in features]).alias("_sd"),
    )
    scaled = [F.coalesce((F.col(c) - F.col("_mean")[i]) / F.col("_sd")[i], F.lit(0.0)) for i, c in enumerate(features)]
    kept = [c for c in rows.columns if c not in features]
    return rows.join(bounded_broadcast(moments.where("_both")), "model").select(*kept, F.array(*scaled).alias("z"))


def _newton_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per model: loss, gradient and information matrix at its coefficients, over all rows of a task."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        named = batch["model"].dictionary_encode()
        x = batch["z"].flatten().to_numpy().reshape(batch.num_rows, -1)
        x = np.hstack([np.ones((len(x), 1)), x])
        margin = np.einsum("ij,ij->i", x, batch["beta"].flatten().to_numpy().reshape(x.shape))
        label = batch["label"].to_numpy()
        p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
        loss = np.logaddexp(0, margin) - label * margin
        codes = named.indices.to_numpy()
        for code, name in enumerate(named.dictionary.to_pylist()):
            at = np.flatnonzero(codes == code)
            xs, ps = x[at], p[at]
            parts = [[loss[at].sum()], xs.T @ (label[at] - ps), ((xs.T * (ps * (1 - ps))) @ xs).ravel()]
            sums[name] = sums.get(name, 0) + np.concatenate(parts)
    yield pa.RecordBatch.from_pydict({
        "model": pa.array(list(sums), pa.string()),
        "sums": pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64())),
    })


def _advanced(row) -> tuple:
    """The state of one model after a step: ``open``, ``fitted``, or ``none`` without a unique estimate."""
    sums = np.sum([list(s) for s in row.sums], axis=0)
    beta, step = np.array(row.beta), np.array(row.step)
    size = len(beta)
    loss, gradient, information = sums[0], sums[1 : size + 1], sums[size + 1 :].reshape(size, size)
    spread = information * 4 if row.spread is None else np.array(row.spread).reshape(size, size)
    if loss > row.loss * (1 + 1e-12) and np.abs(step).max() > 1e-9:
        # Too far: go back half of the way.
        return row.model, beta - step / 2, step / 2, row.loss, spread.ravel(), "open"
    used = np.flatnonzero(np.diag(spread) > 0)
    sizes, directions = np.linalg.eigh(spread[np.ix_(used, used)])
    if sizes[0] < 1e-9 * sizes[-1]:
        return row.model, beta, step, loss, spread.ravel(), "none"
    told = directions / np.sqrt(sizes)
    certainty, turned = np.linalg.eigh(told.T @ information[np.ix_(used, used)] @ told)
    if certainty[0] < CERTAIN:
        return row.model, beta, step, loss, spread.ravel(), "none"
    along = turned.T @ told.T @ gradient[used]
    step = np.zeros(size)
    step[used] = told @ turned @ (along / certainty)
    # The squared Newton decrement bounds how much loss is left to win.
    done = (along**2 / certainty).sum() < 1e-18 * max(loss, 1.0)
    return row.model, beta + step, step, loss, spread.ravel(), "fitted" if done else "open"


def _advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        states = [_advanced(row) for row in batch.itertuples()]
        yield pd.DataFrame(states, columns=["model", "beta", "step", "loss", "spread", "status"])


def fit_each(rows: DataFrame, inputs: int = len(MODEL_FEATURES)) -> DataFrame:
    """``model, beta`` (intercept first) of every model with a unique maximum-likelihood estimate.

    ``rows`` come from ``standardised``; they are read once per step, so cut their lineage before.
    """
    train = rows.where("is_train").select("model", "label", "z")
    zeros = F.array_repeat(F.lit(0.0), inputs + 1)
    states = train.select("model").distinct().select(
        "model", zeros.alias("beta"), zeros.alias("step"), F.lit(float("inf")).alias("loss"),
        F.lit(None).cast("array<double>").alias("spread"), F.lit("open").alias("status"),
    )
    states = saved(states, "model-states")
    fitted = []
    for _ in range(MAX_STEPS):
        sums = (
            train.join(bounded_broadcast(states.select("model", "beta")), "model")
            .mapInArrow(_newton_sums, "model string, sums array<double>")
            .groupBy("model")
            .agg(F.collect_list("sums").alias("sums"))
        )
        after = saved(states.join(sums, "model").mapInPandas(_advance, _STATE), "model-states")
        counts = {r["status"]: r["count"] for r in after.groupBy("status").count().collect()}
        if counts.get("fitted"):
            fitted.append(after.where("status = 'fitted'"))
        if not counts.get("open"):
            break
        states = after.where("status = 'open'")
    found = rows.sparkSession.createDataFrame([], "model string, beta array<double>")
    for part in fitted:
        found = found.unionByName(part.select("model", "beta"))
    return found


def probability(z: str = "z", beta: str = "beta") -> Column:
    """Chance of label 1 by the coefficients ``beta``, intercept first."""
    terms = F.zip_with(F.col(z), F.slice(beta, 2, 1_000_000), lambda a, b: a * b)
    return 1 / (1 + F.exp(-F.aggregate(terms, F.col(beta)[0], lambda a, b: a + b)))


def auc_each(scored: DataFrame, *keys: str) -> DataFrame:
    """``auc`` of ``label, probability`` per key, exact, ties counting one half; NULL without both labels.

    Equal scores are one row, and scores are ranked within narrow bins, whose
    totals are ranked in turn, so no task sorts all scores of a key.
    """
    label = F.col("label")
    scores = scored.groupBy(*keys, "probability").agg(F.count_if(label == 1).alias("p"), F.count_if(label == 0).alias("n"))
    scores = scores.withColumn("bin", F.floor(F.col("probability") * SCORE_BINS))
    bins = scores.groupBy(*keys, "bin").agg(F.sum("n").alias("bin_n"))
    below = Window.partitionBy(*keys).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.select(*keys, "bin", F.coalesce(F.sum("bin_n").over(below), F.lit(0)).alias("below"))
    within = Window.partitionBy(*keys, "bin").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    ranked = scores.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(bins, [*keys, "bin"])
    wins = F.sum(F.col("p") * (F.col("below") + F.col("within") + F.col("n") / 2))
    pairs = F.sum("p").cast("double") * F.sum("n")
    return ranked.groupBy(*keys).agg(F.when(pairs > 0, wins / pairs).alias("auc"))


def held_out_auc(rows: DataFrame, *keys: str, features=MODEL_FEATURES) -> DataFrame:
    """Fits each ``model`` of ``rows`` on its training rows; AUC on the test rows per model and ``keys``."""
    scaled = saved(standardised(rows, features), "model-rows")
    scored = scaled.where("not is_train").join(bounded_broadcast(fit_each(scaled, len(features))), "model")
    return auc_each(scored.select("model", *keys, "label", probability().alias("probability")), "model", *keys)


def site_models(rows: DataFrame) -> DataFrame:
    """Per site: row counts and the test AUC of the site's own model and of the pooled one.

    ``rows`` are prepared model rows. An AUC is NULL when the test rows lack a
    label or the training rows give no unique estimate.
    """
    own = F.struct(F.concat(F.lit("site "), "site_id").alias("model"))
    both = rows.withColumn("_m", F.explode(F.array(own, F.struct(F.lit("pooled").alias("model"))))).select("*", "_m.model")
    aucs = held_out_auc(both.drop("_m", "AnswerId"), "site_id")
    pooled = F.col("model") == "pooled"
    found = aucs.groupBy("site_id").agg(
        F.max(F.when(~pooled, F.col("auc"))).alias("site_auc"), F.max(F.when(pooled, F.col("auc"))).alias("pooled_auc")
    )
    sizes = rows.groupBy("site_id").agg(
        F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )
    return sizes.join(found, "site_id", "left")
