"""Lazy, file-backed boosted trees.

Loading or writing an MLlib model with hundreds of trees takes seconds. Saving and scoring avoid both by using
the model files directly.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from remitwatch.models.tree_paths import TreePaths
from remitwatch.storage import copy_folder


@dataclass(frozen=True)
class StoredTrees:
    """A proxy for a saved `GBTClassificationModel` that loads it on first access to one of its attributes."""

    spark: SparkSession
    folder: str

    @cached_property
    def paths(self) -> TreePaths:
        return TreePaths(self.spark, self.folder)

    def loaded(self) -> "StoredTrees":
        """Eagerly read the data needed for scoring and return ``self``."""
        _ = self.paths
        return self

    def save(self, path: str) -> None:
        copy_folder(self.spark, self.folder, path)

    @cached_property
    def _model(self) -> GBTClassificationModel:
        return GBTClassificationModel.read().session(self.spark).load(self.folder)

    def __getattr__(self, name: str) -> Any:
        if name.startswith("_"):
            raise AttributeError(name)
        return getattr(self._model, name)
