"""Versioned Spark ML models on shared storage. Each save adds a version, and the latest is the current model."""

from datetime import UTC, datetime

from pyspark.ml import Model
from pyspark.sql import SparkSession

from barsmith.folders import Folder, ManagedFolder

_MARKER = "_saved"


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    version_folder = ManagedFolder(
        spark, folder, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    model.save(version_folder.path())
    version_folder.write_text(_MARKER, "")


def get_latest_model_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest fully saved model."""
    models = Folder(spark, folder)
    for version in reversed(models.names()):
        if models.exists(f"{version}/{_MARKER}"):
            return models.path(version)
    raise FileNotFoundError(f"no model has been saved in {folder}")
