"""Settings for input reading, the time-based split, the classifier, the alert threshold and streaming."""

from dataclasses import dataclass

# Minimum recall that a tuned threshold must achieve on the validation set.
RECALL_FLOOR = 0.70

# Default score at or above which monitoring jobs count an alert.
ALERT_THRESHOLD = 0.66

FORMATS = ("csv", "parquet")

# Cell values treated as null in addition to the empty string. These are the pandas CSV reader's defaults.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class ReadSettings:
    """Options for reading logs and batches.

    ``strict`` fails the job on any invalid row. ``text_ids`` reads account and merchant IDs as strings. ``format``
    is one of `FORMATS`; if unset, an input is read as CSV unless its first file starts with the Parquet magic bytes.
    The other options apply to CSV: ``time_pattern`` is a Spark datetime pattern for non-ISO timestamps, and
    ``multi_line`` allows line breaks in quoted cells.
    """

    strict: bool = False
    text_ids: bool = False
    missing_words: tuple[str, ...] = NULL_MARKERS
    time_pattern: str | None = None
    multi_line: bool = True
    format: str | None = None

    def __post_init__(self) -> None:
        if self.format not in (None, *FORMATS):
            raise ValueError(f"format must be one of {FORMATS}, not {self.format}")


@dataclass(frozen=True)
class SplitSettings:
    """Proportions for the time-based split of the transfer log.

    ``train_share`` is the fraction used for warm-up plus fit; the rest is split evenly between validation and test.
    The first ``warmup_share`` of the training data is used only as history.
    """

    train_share: float = 0.8
    warmup_share: float = 0.2

    def __post_init__(self) -> None:
        if not 0 < self.train_share < 1:
            raise ValueError(
                f"train_share must lie between 0 and 1, not {self.train_share}"
            )
        if not 0 <= self.warmup_share < 1:
            raise ValueError(
                f"warmup_share must be at least 0 and below 1, not {self.warmup_share}"
            )

    @property
    def share_before_test(self) -> float:
        return self.train_share + (1 - self.train_share) / 2


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the gradient-boosted tree classifier.

    MLlib does not shrink the values of small leaves, so ``least_leaf_rows`` provides regularization instead.
    """

    tree_count: int = 500
    depth: int = 6
    learning_rate: float = 0.05
    seed: int = 42
    least_leaf_rows: int = 20


@dataclass(frozen=True)
class TrainingSettings:
    """Settings that, together with the input logs, determine the result of a training run.

    ``extra_inputs`` lists numeric columns of the transfer log to use as additional model features.
    """

    split: SplitSettings = SplitSettings()
    trees: TreeSettings = TreeSettings()
    recall_floor: float = RECALL_FLOOR
    extra_inputs: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 0 <= self.recall_floor <= 1:
            raise ValueError(
                f"recall_floor must lie in [0, 1], not {self.recall_floor}"
            )


@dataclass(frozen=True)
class TriggerSettings:
    """Streaming trigger options. ``files_per_batch``, if set, limits the number of files per micro-batch.

    If ``every_seconds`` is set, the stream polls for new files until it is stopped; otherwise it terminates after
    processing the available files.
    """

    files_per_batch: int | None = None
    every_seconds: float | None = None
