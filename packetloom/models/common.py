"""Shared helpers for model training, scoring and persistence."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from packetloom.storage.exports import replace_output

_TRAINING_ROWS_PER_TASK = 100_000
_MIN_TRAINING_TASKS = 4


class EmptyTrainingSetError(ValueError):
    """Raised when the training set has no rows."""


def repartition_for_training(examples: DataFrame, key: str) -> DataFrame:
    """Repartition and sort by the unique ``key``, so seeded training is independent of file layout and row order."""
    row_count = examples.count()
    if not row_count:
        raise EmptyTrainingSetError("no rows to train on")
    num_partitions = max(
        _MIN_TRAINING_TASKS, math.ceil(row_count / _TRAINING_ROWS_PER_TASK)
    )
    return examples.repartition(num_partitions, key).sortWithinPartitions(key)


def positive_class_probability() -> Column:
    """Return 1 - P(negative), as ``probability`` has a single entry if training saw only the negative class."""
    return greatest(1 - vector_to_array(col("probability"))[0], lit(0.0))


def save_model(
    spark: SparkSession, model: Transformer, folder: str, name: str = "model"
) -> str:
    """Save the model to ``<folder>/<name>``, overwriting any existing output, and return that path."""
    pipeline_model = (
        model if isinstance(model, PipelineModel) else PipelineModel([model])
    )
    return replace_output(spark, folder, name, pipeline_model.save)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
