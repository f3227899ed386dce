"""Training from an exported feature table and scoring with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.operators import model
from answerlens.operators.features import model_input
from answerlens.sources.csv_export import read_features_csv
from answerlens.storage import stable


def stored_rows(spark: SparkSession, export: str) -> DataFrame:
    """Model rows of a feature CSV folder; no dump line is read."""
    return stable(model.prepared(model_input(read_features_csv(spark, export))))


def train_from_csv(spark: SparkSession, export: str, model_dir: str) -> None:
    """Fits the acceptance model on a feature CSV folder and saves it, scaling included, as ``model_dir``."""
    model.fit_acceptance_model(stored_rows(spark, export)).save(model_dir)


def load_model(model_dir: str, rows: DataFrame) -> PipelineModel:
    """The saved model, if ``rows`` have all the inputs it was trained on."""
    loaded = PipelineModel.load(model_dir)
    wanted = loaded.stages[0].getInputCols()
    if missing := [c for c in wanted if c not in rows.columns]:
        raise ValueError(f"The stored table lacks inputs of the model: {', '.join(missing)}")
    return loaded


def score_csv(spark: SparkSession, export: str, model_dir: str) -> DataFrame:
    """Every row of a feature CSV folder with the saved model's probability and prediction."""
    rows = stored_rows(spark, export)
    scored = load_model(model_dir, rows).transform(rows)
    chance = vector_to_array("probability")[1]
    return scored.select(
        "site_id", "AnswerId", "is_train", "label", chance.alias("probability"), (chance > 0.5).cast("int").alias("prediction")
    )
