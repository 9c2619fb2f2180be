"""Sketch-based approximations with known error bounds, for logs where the exact jobs are too expensive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df, union_all
from remitwatch.operators.inputs import LABEL
from remitwatch.operators.periods import VALIDATION, is_before
from remitwatch.operators.profiles import PAYER, RECIPIENT, SENDER
from remitwatch.operators.score_bins import estimate_ranking, estimate_thresholds
from remitwatch.operators.skew import coalesce_for_sketch
from remitwatch.settings import RECALL_FLOOR, SplitSettings
from remitwatch.sources.schemas import TRANSFERS
from remitwatch.sources.tables import read_clean, read_history, read_labelled_scores

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4000

# An HLL sketch has at most 2**13 registers, for a standard error of about 1%. Small sets use less memory.
_SKETCH_BITS = 13


def approx_time_cut_points(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Estimate the validation and test cutoffs from one quantile sketch, with the exact row count before each."""
    transfers_df = read_clean(spark, data_dir, TRANSFERS)
    shares = {
        "validation_start": split.train_share,
        "test_start": split.share_before_test,
    }
    quantiles = F.percentile_approx(
        "event_time", list(shares.values()), _QUANTILE_ACCURACY
    )
    total_rows, cutoffs = (
        coalesce_for_sketch(transfers_df).agg(F.count("*"), quantiles).first()
    )
    rows = []
    if total_rows:
        counts_before = transfers_df.agg(
            *(F.count_if(is_before(cutoff)) for cutoff in cutoffs)
        ).first()
        rows = [
            (*target, total_rows, cutoff, count)
            for target, cutoff, count in zip(shares.items(), cutoffs, counts_before)
        ]
    schema = "cut_name string, target_share double, transfer_rows bigint, cut_time timestamp_ntz, rows_before bigint"
    return create_local_df(spark, rows, schema)


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the four distinct counts in the profiles, using a bounded-size HLL sketch per account."""
    logs = read_history(spark, data_dir)

    def estimate_distinct_counts(
        df: DataFrame, account_column: str, columns_by_measure: dict[str, str]
    ) -> DataFrame:
        def build_measure(name: str, column: str) -> Column:
            # Hash first so that empty strings are counted; the sketch would otherwise skip them.
            estimate = F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS)
            )
            return F.struct(
                F.lit(name).alias("measure"),
                F.count("*").alias("row_count"),
                estimate.alias("estimate"),
            )

        measures = F.array(
            *(
                build_measure(name, column)
                for name, column in columns_by_measure.items()
            )
        ).alias("measures")
        accounts_df = df.groupBy(F.col(account_column).alias("account_id")).agg(
            measures
        )
        return accounts_df.select("account_id", F.inline("measures"))

    return union_all(
        [
            estimate_distinct_counts(
                logs.transfers, "user_id", {SENDER.partners: "recipient_id"}
            ),
            estimate_distinct_counts(
                logs.transfers, "recipient_id", {RECIPIENT.partners: "user_id"}
            ),
            estimate_distinct_counts(
                logs.payments,
                "user_id",
                {PAYER.partners: "merchant_id", "trans_unique_countries": "country"},
            ),
        ]
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision per model and holdout from about 1,000 score bins."""
    keys = ["model_name", "holdout"]
    return estimate_ranking(read_labelled_scores(spark, data_dir), keys).drop(
        "legitimate_count"
    )


def approx_best_threshold(
    spark: SparkSession, data_dir: str, *, recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Estimate each model's best validation threshold from score bins. The recall floor is still guaranteed."""
    return estimate_thresholds(
        read_labelled_scores(spark, data_dir, VALIDATION), ["model_name"], recall_floor
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail amounts per currency and label, which pooled means and standard deviations hide."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    grouped = coalesce_for_sketch(read_clean(spark, data_dir, TRANSFERS)).groupBy(
        "currency", LABEL
    )
    return grouped.agg(
        F.count("*").alias("transfer_count"),
        *(
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percentiles)
        ),
    )


def approx_heavy_recipients(
    spark: SparkSession, data_dir: str, *, least_share: float = 0.0005
) -> DataFrame:
    """Find the accounts that receive at least ``least_share`` of all transfers, using bounded memory.

    A frequent-items sketch returns at most ``2 / least_share`` candidates, with no false
    negatives. A second pass counts only the candidates, so the reported counts are exact.
    """
    recipients_df = read_clean(spark, data_dir, TRANSFERS).select("recipient_id")
    (candidate_ids,) = (
        coalesce_for_sketch(recipients_df)
        .freqItems(["recipient_id"], least_share / 2)
        .first()
    )
    candidates_df = create_local_df(
        spark, [(account,) for account in candidate_ids], "candidate bigint"
    )
    joined_df = recipients_df.join(
        F.broadcast(candidates_df), F.col("recipient_id") == F.col("candidate"), "left"
    )
    counts = dict(joined_df.groupBy("candidate").count().collect())
    total = sum(counts.values())
    heavy_hitters = [
        (account, counts[account], total)
        for account in candidate_ids
        if counts[account] / total >= least_share
    ]
    return create_local_df(
        spark,
        heavy_hitters,
        "recipient_id bigint, estimated_count bigint, total_transfers bigint",
    )
