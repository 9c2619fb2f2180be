"""Versioned storage for models and their decision thresholds.

Each trained model is saved to an immutable directory under ``versions``. ``model.json`` points to the latest
version, and ``threshold.json`` to the version it was tuned for. Scoring uses the latter, so the model and
threshold always match and the previous pair stays active while a new model is being trained.
"""

import uuid
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from remitwatch.errors import MissingInputError
from remitwatch.models.boosted_trees import FraudModel, apply_threshold
from remitwatch.models.stored_trees import StoredTrees
from remitwatch.operators.encoding import CategoryRates
from remitwatch.operators.inputs import CATEGORICAL_FEATURES, get_extra_features
from remitwatch.settings import TreeSettings
from remitwatch.storage import exists, read_json, write_json

DEFAULT_MODEL_NAME = "fraud_model"


@lru_cache(maxsize=1)
def _load_trees(spark: SparkSession, version_folder: str) -> StoredTrees:
    """Load a version's trees. Versions are immutable, so the last result is safe to cache."""
    return StoredTrees(spark, f"{version_folder}/trees").loaded()


@dataclass(frozen=True)
class TunedModel:
    model: FraudModel
    threshold: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability and alert decision to ``df``."""
        return apply_threshold(self.model.score(df), self.threshold)


@dataclass(frozen=True)
class SavedModel:
    """A handle to a named model in a model directory."""

    spark: SparkSession
    model_dir: str
    name: str = DEFAULT_MODEL_NAME

    @property
    def path(self) -> str:
        return f"{self.model_dir}/{self.name}"

    def is_fitted(self) -> bool:
        return exists(self.spark, f"{self.path}/model.json")

    def is_tuned(self) -> bool:
        return self.is_fitted() and exists(self.spark, f"{self.path}/threshold.json")

    def save(self, model: FraudModel, features_path: str | None = None) -> None:
        """Save the trees, category rates and feature list as a new version, recording the source feature table."""
        version = uuid.uuid4().hex
        folder = f"{self.path}/versions/{version}"
        model.trees.save(f"{folder}/trees")
        model.rates.save(f"{folder}/categories")
        metadata = {
            "inputs": list(model.inputs),
            "categorical_inputs": [
                name for name in model.inputs if name in CATEGORICAL_FEATURES
            ],
            "settings": asdict(model.settings),
        }
        write_json(self.spark, f"{folder}/about.json", metadata)
        write_json(
            self.spark,
            f"{self.path}/model.json",
            {"version": version, "features": features_path},
        )

    def load(self) -> FraudModel:
        """Load the latest version, whether or not it has a tuned threshold."""
        return self._load(self._latest()["version"])

    def features_path(self) -> str | None:
        return self._latest()["features"]

    def save_threshold(
        self, model: FraudModel, threshold: float, **metrics: float
    ) -> None:
        """Save the threshold and make ``model`` the active version. It must have been loaded from this path."""
        tuning = {
            "threshold": threshold,
            "version": model.folder.rpartition("/")[2],
            **metrics,
        }
        write_json(self.spark, f"{self.path}/threshold.json", tuning)

    def require_tuned(self) -> None:
        """Raise `MissingInputError` if the model or its threshold is missing."""
        self._latest()
        if not self.is_tuned():
            raise MissingInputError(
                f"The model at {self.path} has no threshold yet; run its threshold stage"
            )

    def tuning(self) -> dict[str, Any]:
        """Return the active ``threshold`` and the model ``version`` it was tuned for."""
        self.require_tuned()
        return read_json(self.spark, f"{self.path}/threshold.json")

    def extra_inputs(self) -> tuple[str, ...]:
        """Return the extra feature columns that the active model requires for scoring."""
        return get_extra_features(self._about(self.tuning()["version"])["inputs"])

    def load_tuned(self) -> TunedModel:
        tuning = self.tuning()
        return TunedModel(self._load(tuning["version"]), tuning["threshold"])

    def _latest(self) -> dict[str, Any]:
        latest = read_json(self.spark, f"{self.path}/model.json")
        if latest is None:
            raise MissingInputError(
                f"No model is saved at {self.path}; train one first"
            )
        return latest

    def _about(self, version: str) -> dict[str, Any]:
        metadata = read_json(self.spark, f"{self.path}/versions/{version}/about.json")
        if metadata is None:
            raise MissingInputError(
                f"The model's files are gone from {self.path}/versions/{version}"
            )
        return metadata

    def _load(self, version: str) -> FraudModel:
        folder = f"{self.path}/versions/{version}"
        metadata = self._about(version)
        return FraudModel(
            inputs=tuple(metadata["inputs"]),
            rates=CategoryRates.load(self.spark, f"{folder}/categories"),
            trees=_load_trees(self.spark, folder),
            settings=TreeSettings(**metadata["settings"]),
            folder=folder,
        )
