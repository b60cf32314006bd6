"""Versioned storage for fitted models. Each save adds a new version and never overwrites."""

from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tallyhouse.sources import folders

_COMPLETION_MARKER = "finished"


class ModelStore:
    """Stores models in a folder, by default ``models`` under the session's shared root."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = folder or f"{folders.shared_root(spark)}/models"

    def save(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save the model as the latest version of ``name`` and return it."""
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        version_dir = f"{self._folder}/{name}/{folders.unique_name(timestamp)}"
        model.save(f"{version_dir}/model")
        folders.make_folder(self._spark, f"{version_dir}/{_COMPLETION_MARKER}")
        return model

    def load(self, name: str) -> PipelineModel:
        """Load the latest version of ``name`` that has a completion marker."""
        model_dir = f"{self._folder}/{name}"
        for version in sorted(
            folders.list_subfolders(self._spark, model_dir), reverse=True
        ):
            if _COMPLETION_MARKER in folders.list_subfolders(
                self._spark, f"{model_dir}/{version}"
            ):
                return PipelineModel.load(f"{model_dir}/{version}/model")
        raise FileNotFoundError(f"No model has been saved in {model_dir}.")
