"""Storage for the labelled features of the fit, validation and test periods."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remitwatch.errors import DataError, MissingInputError
from remitwatch.operators.inputs import CATEGORICAL_FEATURES, LABEL, MODEL_FEATURES
from remitwatch.operators.periods import find_period_cutoffs, filter_by_period
from remitwatch.operators.snapshots import History, build_period_features
from remitwatch.settings import SplitSettings
from remitwatch.storage import exists, store, write_json

# Columns that identify a transfer. Those present in the log are retained, but none is a model feature.
ROW_KEYS = ("row_id", "file_name", "line_no")


@dataclass(frozen=True)
class FeatureTable:
    """A Parquet table partitioned by period, with a metadata file listing its feature and label columns."""

    spark: SparkSession
    path: str

    def build(
        self,
        history: History,
        split: SplitSettings = SplitSettings(),
        extra_inputs: Sequence[str] = (),
    ) -> "FeatureTable":
        """Split the logs, build each period's features from the history before it, and overwrite the table."""
        cutoffs = find_period_cutoffs(history.transfers, split)
        feature_cols = [*MODEL_FEATURES, *extra_inputs]
        keys = [name for name in ROW_KEYS if name in history.transfers.columns]
        with history.sized():
            features = build_period_features(history, cutoffs).select(
                *keys, "period", *feature_cols, LABEL, "event_time"
            )
            store(features, self.path, ["period"])
        metadata = {
            "inputs": feature_cols,
            "categorical_inputs": CATEGORICAL_FEATURES,
            "label": LABEL,
            "period_starts": {
                period: start.isoformat() for period, start in cutoffs.starts.items()
            },
        }
        write_json(self.spark, f"{self.path}/_features.json", metadata)
        return self

    def exists(self) -> bool:
        """Return whether a build has completed. The metadata file is written last and acts as a success marker."""
        return exists(self.spark, f"{self.path}/_features.json")

    def read(self, *periods: str) -> DataFrame:
        """Read the given periods, or all periods by default. Only the matching partitions are scanned."""
        if not self.exists():
            raise MissingInputError(
                f"No finished feature table is stored at {self.path}"
            )
        df = self.spark.read.parquet(self.path)
        if LABEL not in df.columns:
            raise DataError(
                f"The feature table at {self.path} has no label column {LABEL}"
            )
        return filter_by_period(df, *periods) if periods else df
