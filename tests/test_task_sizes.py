"""Tests that task count grows with input size while task size and intermediate data stay bounded."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from remitwatch.catalog import JOBS
from remitwatch.functions.summaries import total
from remitwatch.operators import skew
from remitwatch.operators.running import POSITION, Events, attach_prior_summaries
from tests.made_up import write_table


@pytest.fixture
def small_tasks(spark) -> Iterator[None]:
    spark.conf.set(skew.TASK_ROWS_SETTING, "200")
    yield
    spark.conf.unset(skew.TASK_ROWS_SETTING)


@pytest.fixture
def shuffle_widths(small_tasks, monkeypatch) -> list[int]:
    """Record the shuffle partition count in effect for each Parquet write."""
    partition_counts = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        partition_counts.append(
            int(writer._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return partition_counts


@pytest.mark.parametrize(
    "name",
    [
        "batch_file_features",
        "stream_daily_user_activity",
        "training_feature_sets",
        "monthly_backfill_features",
        "snapshot_staleness",
        "feature_drift",
        "feature_separation",
    ],
)
def test_job_scales_shuffle_partitions_with_input_and_restores_config(
    spark, small_dir, shuffle_widths, name
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    JOBS[name](spark, small_dir)
    assert max(shuffle_widths) >= 12
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


@pytest.mark.usefixtures("small_tasks", "split_keys")
def test_timeline_sort_respects_rows_per_task_limit(spark):
    row_count = 400 * spark.sparkContext.defaultParallelism
    df = spark.range(row_count).select(F.floor(F.col("id") / 4).alias("key"), "id")
    events_df = df.select("key", F.col("id").alias(POSITION), F.lit(1).alias("earlier"))
    result_df = attach_prior_summaries(
        df, F.col("id"), Events(events_df, ["key"], {"earlier": total})
    )
    result_pdf = result_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(result_pdf) == row_count and (result_pdf.earlier == result_pdf.id % 4).all()
    )
    assert result_pdf.task.value_counts().max() <= 200


@pytest.mark.usefixtures("split_keys")
def test_salting_splits_hot_key_but_colocates_each_pair(spark):
    df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id % 500 AS partner"
    )
    salted_pdf = skew.repartition_with_salt(df, "key", "partner").toPandas()
    assert (
        len(salted_pdf) == 6000
        and salted_pdf.groupby(["key", skew.PIECE]).size().max() < 250
    )
    assert salted_pdf.groupby(["key", "partner"])[skew.PIECE].nunique().max() == 1
