"""Held-out evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``(correct, total, accuracy)``; a null prediction counts as wrong.

    ``accuracy`` is null when there are no rows.
    """
    hit = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    return predictions.agg(
        F.count_if(hit).cast("long").alias("correct"), F.count(F.lit(1)).cast("long").alias("total")
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("total")))
