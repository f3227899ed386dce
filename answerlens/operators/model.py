"""The acceptance model: split, scale, fit, score and evaluate.

The model is a binomial logistic regression on the ten standardised model
inputs, label "the answer has at least one accepting vote". It is built from
MLlib stages (``VectorAssembler``, ``StandardScaler``,
``LogisticRegression``); every statistic is an aggregate over the distributed
rows, and only fitted parameters (a few dozen numbers) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.schemas import ACCEPTANCE, MODEL_FEATURES, SPLIT_SEED, TRAIN_FRACTION, FeatureSpec


class ModelFitError(ValueError):
    """The training rows admit no unique maximum-likelihood fit."""


def with_label(model_rows: DataFrame, spec: FeatureSpec = ACCEPTANCE) -> DataFrame:
    """Adds ``label``: 1 when the answer has any accepting vote (or what ``spec`` takes instead), else 0."""
    return model_rows.withColumn("label", (F.col(spec.column(spec.label)) > 0).cast("int"))


def split_flag(seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, unit: str = "AnswerId"):
    """True for training rows: the first 8 hex digits of md5('seed:site:answer')
    below ``fraction`` of 2^32. Depends only on the row's own keys; another
    ``unit`` than the answer keeps all rows of one unit on one side."""
    key = F.concat_ws(":", F.lit(str(seed)), F.col("site_id"), F.col(unit).cast("string"))
    bucket = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return bucket.cast("double") < F.lit(fraction * 2.0**32)


def train_test_split(model_rows: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    return model_rows.select("site_id", "AnswerId", split_flag(seed, fraction).alias("is_train"))


def feature_array(features=MODEL_FEATURES):
    return F.array(*[F.col(c).cast("double") for c in features])


def feature_vectors(model_rows: DataFrame) -> DataFrame:
    """The ten model inputs of each row as an array of doubles, with the label."""
    return with_label(model_rows).select("site_id", "AnswerId", "label", feature_array().alias("features"))


def prepared(
    model_rows: DataFrame, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION, spec: FeatureSpec = ACCEPTANCE
) -> DataFrame:
    """Model rows with label, split flag and the raw inputs cast to double."""
    return with_label(model_rows, spec).select(
        "site_id",
        "AnswerId",
        "label",
        split_flag(seed, fraction).alias("is_train"),
        *[F.col(c).cast("double").alias(c) for c in spec.input_columns],
        *spec.carried,
    )


def _assembler(features=MODEL_FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def _scaler() -> StandardScaler:
    # Sample standard deviation; a constant input scales to 0.
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)


def scaled_features(rows: DataFrame) -> DataFrame:
    """Every prepared row with its inputs standardised by training-row statistics."""
    train = rows.where("is_train")
    stages = Pipeline(stages=[_assembler(), _scaler()]).fit(train)
    return stages.transform(rows).select(
        "site_id", "AnswerId", "is_train", "label", vector_to_array("scaled").alias("scaled")
    )


def scaler_statistics(rows: DataFrame) -> DataFrame:
    """Count, mean, sample sd, min and max of each input over training rows; one pass."""
    train = rows.where("is_train")
    aggs = []
    for c in MODEL_FEATURES:
        aggs += [
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = train.agg(F.count(F.lit(1)).alias("n"), *aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i + 1).alias("position"),
            F.col("n").alias("n"),
            F.col(f"{c}__mean").cast("double").alias("mean"),
            F.when(F.col("n") >= 2, F.col(f"{c}__sd")).cast("double").alias("sd"),
            F.col(f"{c}__min").cast("double").alias("min"),
            F.col(f"{c}__max").cast("double").alias("max"),
        )
        for i, c in enumerate(MODEL_FEATURES)
    ]
    return wide.select(F.inline(F.array(*entries)))


def _check_classes(train: DataFrame) -> None:
    row = train.agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    ).first()
    if row is None or not row["pos"] or not row["neg"]:
        raise ModelFitError("training rows hold a single label value; the model cannot be fitted")


def fit_acceptance_model(
    rows: DataFrame, max_iter: int = 500, tol: float = 1e-10, features=MODEL_FEATURES
) -> PipelineModel:
    """Fits assembler, scaler and an unregularised binomial logistic regression
    of the columns ``features`` on the training rows.

    Raises ``ModelFitError`` for a single-class training set, and when the
    fitted model separates the training rows perfectly (no finite maximum
    likelihood estimate exists then).
    """
    train = rows.where("is_train")
    _check_classes(train)
    lr = LogisticRegression(
        featuresCol="scaled",
        labelCol="label",
        family="binomial",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
        maxIter=max_iter,
        tol=tol,
    )
    model = Pipeline(stages=[_assembler(features), _scaler(), lr]).fit(train)
    if model.stages[-1].summary.totalIterations >= max_iter:
        raise ModelFitError(f"the fit did not converge within {max_iter} iterations")
    _check_separation(model, train)
    return model


def spread_and_information(scored: DataFrame, inputs: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of the scaled inputs (intercept first), and the model's observed information matrix."""
    p = vector_to_array("probability")[1]
    x = [F.lit(1.0), *(vector_to_array("scaled")[i] for i in range(inputs))]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]
    sums = scored.agg(*(F.sum(x[i] * x[j] * w) for w in (F.lit(1.0), p * (1 - p)) for i, j in pairs)).first()
    spread, information = np.zeros((len(x), len(x))), np.zeros((len(x), len(x)))
    for n, (i, j) in enumerate(pairs):
        spread[i, j] = spread[j, i] = sums[n]
        information[i, j] = information[j, i] = sums[len(pairs) + n]
    return spread, information


def _check_separation(model: PipelineModel, train: DataFrame) -> None:
    scored = model.transform(train)
    margin = vector_to_array("rawPrediction")[1]
    row = scored.agg(
        F.min(F.when(F.col("label") == 1, margin)).alias("pos_min"),
        F.max(F.when(F.col("label") == 0, margin)).alias("neg_max"),
    ).first()
    if row["pos_min"] is not None and row["neg_max"] is not None and row["pos_min"] > row["neg_max"]:
        raise ModelFitError("training rows are perfectly separated; no maximum-likelihood estimate exists")
    # Some inputs may separate part of the rows (say, be nonzero for accepted
    # answers only). Then the rows that tell about a direction are all certain:
    # their mean p * (1 - p) along it vanishes. Constant inputs tell nothing.
    spread, information = spread_and_information(scored, model.stages[-1].numFeatures)
    sizes, directions = np.linalg.eigh(spread)
    told = directions[:, sizes > 1e-9 * sizes.max()] / np.sqrt(sizes[sizes > 1e-9 * sizes.max()])
    if np.linalg.eigvalsh(told.T @ information @ told).min() < 1e-6:
        raise ModelFitError("an input separates part of the training rows; no maximum-likelihood estimate exists")


def model_coefficients(spark: SparkSession, model: PipelineModel, terms=MODEL_FEATURES) -> DataFrame:
    """One row per input with its coefficient on the standardised scale, then the intercept."""
    lr = model.stages[-1]
    rows = [(name, float(v)) for name, v in zip(terms, lr.coefficients.toArray(), strict=True)]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def score_answers(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Test rows with log-odds, acceptance probability and predicted class."""
    test = rows.where(~F.col("is_train"))
    scored = model.transform(test)
    return scored.select(
        "site_id",
        "AnswerId",
        "label",
        vector_to_array("rawPrediction")[1].alias("raw"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
    )


def feature_correlation(scaled: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of scaled inputs on test rows.

    One aggregation computes all pair covariances and deviations; the
    diagonal is 1, and a pair involving a constant input is NULL.
    """
    test = scaled.where(~F.col("is_train")).select(
        *[F.col("scaled")[i].alias(f"x{i}") for i in range(len(MODEL_FEATURES))]
    )
    k = len(MODEL_FEATURES)
    # Merging partial deviations can leave a constant input a tiny one.
    varies = [F.min(f"x{i}") < F.max(f"x{i}") for i in range(k)]
    aggs = [F.when(varies[i], F.stddev_samp(f"x{i}")).alias(f"sd{i}") for i in range(k)]
    aggs += [F.covar_samp(f"x{i}", f"x{j}").alias(f"cov{i}_{j}") for i in range(k) for j in range(i + 1, k)]
    wide = test.agg(*aggs)
    entries = []
    for i, a in enumerate(MODEL_FEATURES):
        for j, b in enumerate(MODEL_FEATURES):
            if i == j:
                value = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                denom = F.col(f"sd{i}") * F.col(f"sd{j}")
                value = F.when(denom > 0, F.col(f"cov{lo}_{hi}") / denom)
            entries.append(
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), value.cast("double").alias("corr"))
            )
    return wide.select(F.inline(F.array(*entries)))


def label_counts(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    )


def _auc(scored: DataFrame) -> float | None:
    counts = label_counts(scored).first()
    if not counts["positives"] or not counts["negatives"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    value = evaluator.evaluate(scored.select(F.col("probability"), F.col("label").cast("double")))
    return None if value is None or math.isnan(value) else float(value)


def _binned_auc(scored: DataFrame, bins: int) -> float | None:
    """AUC over at most ``bins`` groups of scores of about equal size; no sort of all scores."""
    cuts = scored.approxQuantile("probability", [i / bins for i in range(1, bins)], 0.1 / bins)
    splits = [-math.inf, *(sorted(set(cuts)) or [0.5]), math.inf]
    binned = Bucketizer(splits=splits, inputCol="probability", outputCol="bin").transform(scored)
    rows = binned.groupBy("bin").agg(
        F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")
    )
    below = wins = positives = 0
    for r in sorted(rows.collect(), key=lambda r: r["bin"]):
        wins += r["positives"] * (below + r["negatives"] / 2)
        below, positives = below + r["negatives"], positives + r["positives"]
    return wins / (positives * below) if positives and below else None


def roc_auc(scored: DataFrame, bins: int = 0) -> DataFrame:
    """Area under the ROC curve, ties counting one half; ``bins=0`` is exact.

    MLlib sorts the distinct scores with a range partitioner and accumulates
    counts across partitions, so no single task sees all scores.
    """
    auc = _binned_auc(scored, bins) if bins else _auc(scored)
    return label_counts(scored).select(F.lit(auc).cast("double").alias("auc"), "positives", "negatives")


def confusion_counts(scored: DataFrame) -> DataFrame:
    label, pred = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
    )


def model_report(
    spark: SparkSession,
    rows: DataFrame,
    model: PipelineModel,
) -> DataFrame:
    """One long table (section, name, value) of the whole modelling run."""
    scaled = scaled_features(rows)
    scored = score_answers(model, rows)
    value = F.col("value").cast("double")

    features = spark.createDataFrame(
        [("feature", name, float(i + 1)) for i, name in enumerate(MODEL_FEATURES)],
        "section string, name string, value double",
    )
    coefficients = model_coefficients(spark, model).select(
        F.lit("coefficient").alias("section"), F.col("term").alias("name"), F.col("coefficient").alias("value")
    )
    correlations = feature_correlation(scaled).select(
        F.lit("correlation").alias("section"),
        F.concat_ws("|", "feature_a", "feature_b").alias("name"),
        F.col("corr").alias("value"),
    )
    auc = roc_auc(scored)
    metrics = auc.select(
        F.inline(
            F.array(
                F.struct(F.lit("auc").alias("name"), F.col("auc").cast("double").alias("value")),
                F.struct(F.lit("positives").alias("name"), F.col("positives").cast("double").alias("value")),
                F.struct(F.lit("negatives").alias("name"), F.col("negatives").cast("double").alias("value")),
            )
        )
    ).select(F.lit("metric").alias("section"), "name", value.alias("value"))
    confusion = confusion_counts(scored).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
                    for c in ("tn", "fp", "fn", "tp")
                ]
            )
        )
    ).select(F.lit("confusion").alias("section"), "name", value.alias("value"))
    sizes = rows.agg(
        F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test")
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("train").alias("name"), F.col("train").cast("double").alias("value")),
                F.struct(F.lit("test").alias("name"), F.col("test").cast("double").alias("value")),
            )
        )
    ).select(F.lit("rows").alias("section"), "name", value.alias("value"))
    return (
        features.unionByName(coefficients)
        .unionByName(correlations)
        .unionByName(metrics)
        .unionByName(confusion)
        .unionByName(sizes)
    )
