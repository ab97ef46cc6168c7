"""Persisting fitted state: MLlib pipelines and prediction tables.

Fitted models are written with MLlib's own writer, and out-of-fold or test
predictions as Parquet, both into folders that do not exist yet, so a later
job (or a rerun after a lost executor) can load them instead of refitting.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def save_predictions(predictions: DataFrame, path: str, partition_by=()) -> None:
    writer = predictions.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_predictions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
