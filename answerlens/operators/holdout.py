"""How much the choice of held-out rows flatters the model."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.operators.grouped_models import held_out_auc
from answerlens.operators.model import split_flag, with_label
from answerlens.schemas import MODEL_FEATURES
from answerlens.storage import stable

#: Ranges counted in one pass over the values.
RANGES = 1_000


def exact_quantile(rows: DataFrame, column: str, share: str) -> int | None:
    """The least value of a whole-number column that at least ``share`` (say ``0.8``) of the values don't exceed.

    Counts values in equal ranges and goes on within the one that holds the
    result, so nothing is sorted: a few passes, each with one small row per range.
    """
    values = rows.select(F.col(column).cast("bigint").alias("v")).where("v is not null")
    total, low, high = values.agg(F.count(F.lit(1)), F.min("v"), F.max("v")).first()
    wanted = math.ceil(Fraction(share) * total)
    while total and low < high:
        width = -(-(high - low + 1) // RANGES)
        inside = values.where(F.col("v").between(low, high))
        counts = inside.groupBy(F.expr(f"(v - {low}) div {width}").alias("range")).count().collect()
        for number, count in sorted((r["range"], r["count"]) for r in counts):
            if wanted <= count:
                low, high = low + number * width, min(high, low + (number + 1) * width - 1)
                break
            wanted -= count
    return low


def holdout_comparison(model_rows: DataFrame, share: str = "0.8") -> DataFrame:
    """Per split: row counts and test AUC when answers, whole questions or the latest answers are held out.

    ``model_rows`` carry ``ParentId`` and ``AnswerCreationDate``. The AUC is
    NULL when the test rows lack a label or the training rows give no unique estimate.
    """
    rows = stable(with_label(model_rows).select("site_id", "AnswerId", "ParentId", "AnswerCreationDate", "label", *MODEL_FEATURES))
    cut = exact_quantile(rows, "AnswerCreationDate", share)
    sides = {
        "answer": split_flag(),
        "question": split_flag(unit="ParentId"),
        "time": F.col("AnswerCreationDate") <= F.lit(cut),
    }
    splits = F.explode(F.array(*[F.struct(F.lit(n).alias("model"), side.alias("is_train")) for n, side in sides.items()]))
    inputs = [F.col(c).cast("double").alias(c) for c in MODEL_FEATURES]
    split = rows.select("label", *inputs, splits.alias("_side")).select("_side.*", "label", *MODEL_FEATURES)
    sizes = split.groupBy("model").agg(
        F.count_if("is_train").alias("train_rows"), F.count_if(~F.col("is_train")).alias("test_rows")
    )
    names = rows.sparkSession.createDataFrame([(n,) for n in sides], "model string")
    found = names.join(sizes, "model", "left").join(held_out_auc(split), "model", "left").fillna(0, ["train_rows", "test_rows"])
    return found.withColumnRenamed("model", "split")
