"""Target encoding of sender, recipient and currency as smoothed fraud rates, learned from the fit period only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.operators.encoding import (
    CategoryRates,
    encode_in_time_order,
    encode_out_of_fold,
    encoded_name,
)
from remitwatch.operators.inputs import CATEGORICAL_FEATURES, LABEL
from remitwatch.operators.periods import find_period_cutoffs, is_before
from remitwatch.settings import SplitSettings
from remitwatch.sources.schemas import TRANSFERS
from remitwatch.sources.tables import read_clean
from remitwatch.storage import new_scratch_path

_OUTPUT_COLUMNS = ["row_id", "period", *map(encoded_name, CATEGORICAL_FEATURES)]


def _split_fit_and_holdout(
    spark: SparkSession, data_dir: str, split: SplitSettings
) -> tuple[DataFrame, DataFrame]:
    transfers_df = read_clean(spark, data_dir, TRANSFERS).select(
        "row_id", "event_time", *CATEGORICAL_FEATURES, LABEL
    )
    cutoffs = find_period_cutoffs(transfers_df, split)
    df = cutoffs.after_warmup(transfers_df)
    in_fit_period = is_before(cutoffs.validation_start)
    return df.where(in_fit_period), df.where(~in_fit_period)


def out_of_fold_target_encoding(
    spark: SparkSession,
    data_dir: str,
    *,
    work_dir: str | None = None,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Encode fit rows out of fold, and holdout rows with the saved rates from the full fit period."""
    fit_df, holdout_df = _split_fit_and_holdout(spark, data_dir, split)
    encoded_df, prior = encode_out_of_fold(
        fit_df, CATEGORICAL_FEATURES, F.col("row_id")
    )
    path = f"{work_dir or new_scratch_path(spark, 'encoding')}/category_rates"
    rates = CategoryRates.learn(fit_df, CATEGORICAL_FEATURES, prior).save(path)
    return encoded_df.unionByName(rates.encode(holdout_df)).select(*_OUTPUT_COLUMNS)


def ordered_target_encoding(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Encode each row using only earlier fit rows, to prevent leakage from future labels."""
    fit_df, holdout_df = _split_fit_and_holdout(spark, data_dir, split)
    return encode_in_time_order(
        fit_df.unionByName(holdout_df), fit_df, CATEGORICAL_FEATURES
    ).select(*_OUTPUT_COLUMNS)
