"""Versioned storage for fitted pipelines, so that saving a model never affects concurrent readers."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from payrank.errors import InputError
from payrank.files import get_latest_version_path, get_next_version_path, touch


def save_pipeline(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model as the next version in `folder` and commit it with a `_SUCCESS` marker."""
    path = get_next_version_path(spark, folder)
    model.save(path)
    touch(spark, f"{path}/_SUCCESS")


def load_pipeline(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest committed version of the model."""
    if path := get_latest_version_path(spark, folder):
        return PipelineModel.load(path)
    raise InputError(f"{folder} holds no fitted model")
