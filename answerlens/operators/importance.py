"""Which model inputs matter, and how far sites differ in them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.operators.grouped_models import auc_each, fit_each, probability, standardised
from answerlens.operators.model import fit_acceptance_model, model_coefficients, spread_and_information
from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import MODEL_FEATURES
from answerlens.storage import saved


def auc_without(rows: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """``term, auc_without``: the test AUC of the model fitted anew without each input in turn.

    All these models are fitted together over one copy of the scaled rows.
    """
    scaled = saved(standardised(rows.withColumn("model", F.lit("all")), features).select("label", "is_train", "z"), "model-rows")
    left_out = F.posexplode(F.array(*[F.lit(c) for c in features])).alias("_at", "model")
    others = F.transform("z", lambda x, i: F.when(i == F.col("_at"), 0.0).otherwise(x))
    models = scaled.select("*", left_out).select("model", "label", "is_train", others.alias("z"))
    scored = models.where("not is_train").join(bounded_broadcast(fit_each(models, len(features))), "model")
    aucs = auc_each(scored.select("model", "label", probability().alias("probability")), "model")
    return aucs.select(F.col("model").alias("term"), F.col("auc").alias("auc_without"))


def input_importance(rows: DataFrame) -> DataFrame:
    """Per input of the acceptance model its coefficient, standard error, p-value and the AUC without it.

    Standard errors come from the observed information matrix; p-values are
    two-sided. An input that is constant over the training rows has coefficient
    0 and neither of them. Raises ``ModelFitError`` as the fit does.
    """
    spark = rows.sparkSession
    fitted = fit_acceptance_model(rows)
    coefficients = [r["coefficient"] for r in model_coefficients(spark, fitted).collect()]
    spread, information = spread_and_information(fitted.transform(rows.where("is_train")), len(MODEL_FEATURES))
    used = np.flatnonzero(np.diag(spread) > 0)
    errors = dict(zip(used.tolist(), np.sqrt(np.diag(np.linalg.inv(information[np.ix_(used, used)]))).tolist(), strict=True))
    terms = []
    for i, term in enumerate(MODEL_FEATURES):
        error = errors.get(i + 1)
        p_value = math.erfc(abs(coefficients[i] / error) / math.sqrt(2)) if error else None
        terms.append((term, coefficients[i] if error else 0.0, error, p_value))
    found = spark.createDataFrame(terms, "term string, coefficient double, std_error double, p_value double")
    return found.join(auc_without(rows), "term", "left")


def site_input_profile(model_rows: DataFrame) -> DataFrame:
    """Per site and model input: row count, mean and sample deviation, unscaled.

    The deviation is NULL for a single row and exactly 0 when all values are equal.
    """
    inputs = [F.col(c).cast("double") for c in MODEL_FEATURES]
    moments = model_rows.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.struct(
                F.avg(x).alias("mean"),
                F.when(F.count(x) > 1, F.when(F.min(x) == F.max(x), 0.0).otherwise(F.stddev_samp(x))).alias("sd"),
            ).alias(c)
            for c, x in zip(MODEL_FEATURES, inputs, strict=True)
        ],
    )
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), "n", f"{c}.mean", f"{c}.sd") for c in MODEL_FEATURES]))
    return moments.select("site_id", each)
