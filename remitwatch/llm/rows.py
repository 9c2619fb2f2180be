"""Helpers to identify, number and sample rows in tables without a primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.operators.skew import (
    PIECES_PER_TASK,
    get_hot_key_threshold,
    broadcast_semi_join,
    get_shuffle_parallelism,
    estimate_size,
)
from remitwatch.storage import Scratch, quoted

ROW_KEY = "row_key"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as the replacement character."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def row_key(docs: DataFrame) -> Column:
    """Build a non-null surrogate key that distinguishes rows unless they match in every column."""
    columns = [F.col(quoted(name)) for name in docs.columns]
    content_hash = F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )
    # A materialized key is read back with nullable fields, and joining on mismatched types would add a shuffle.
    key_type = f"struct<doc_id: {docs.select('doc_id').dtypes[0][1]}, content: bigint>"
    return F.struct("doc_id", content_hash).cast(key_type).alias(ROW_KEY)


def tiebreak_order() -> list[Column]:
    """Return the sort columns that break ties between rows with a `row_key`."""
    return [F.col(ROW_KEY)["doc_id"].isNull(), F.col(ROW_KEY)]


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str] = ()
) -> DataFrame:
    """Add the named fields of ``struct`` (all by default) to ``df`` as top-level columns."""
    temp_col = unused_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, struct)
    fields = {
        name: F.col(temp_col)[name]
        for name in field_names or with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def distinct_rows(docs: DataFrame, keys: DataFrame, payload: Column | str) -> DataFrame:
    """Return the `row_key` and ``payload`` column of each distinct row, given the materialized ``keys`` of all rows.

    Deduplication sorts the payload twice, so it is added to the plan only if the keys contain duplicates.
    """
    rows = docs.select(row_key(docs), payload)
    return (
        rows
        if keys.groupBy(ROW_KEY).count().where("count > 1").isEmpty()
        else rows.dropDuplicates([ROW_KEY])
    )


def _join_selected_rows(
    docs: DataFrame, keys: DataFrame, selected: DataFrame
) -> DataFrame:
    """Join each distinct ``row`` struct to its single entry in ``selected``. Texts are shuffled once and streamed."""
    return distinct_rows(docs, keys, F.struct("*").alias("row")).join(
        selected.hint("shuffle_hash"), ROW_KEY
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` in the materialized ``decisions``.

    ``decisions`` must cover all rows and keep at most one of any set of identical rows.
    """
    return _join_selected_rows(
        docs, decisions, decisions.where("kept").select(ROW_KEY)
    ).select("row.*")


def replicate_rows(docs: DataFrame, keys: DataFrame, selected: DataFrame) -> DataFrame:
    """Emit each distinct row of ``docs`` once per occurrence of its `row_key` in ``selected``.

    ``keys`` holds the materialized keys of all rows. Copies of a hot key are spread across tasks to avoid skew.
    """
    spark = docs.sparkSession
    n_copies = F.col("times")
    first_copy = F.col("first")
    counts = selected.groupBy(ROW_KEY).agg(F.count("*").alias("times"))
    counts, metrics = Scratch(spark, "repeats").measured(counts, most=F.max(n_copies))
    selected_rows = _join_selected_rows(docs, keys, counts)
    hot_key_threshold = get_hot_key_threshold(spark)
    if (metrics["most"] or 0) > hot_key_threshold:
        chunks = selected_rows.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(hot_key_threshold))),
        )
        repartitioned = chunks.repartition(
            get_shuffle_parallelism(spark), ROW_KEY, first_copy
        )
        selected_rows = repartitioned.withColumn(
            "times", F.least(n_copies - first_copy, F.lit(hot_key_threshold))
        )
    return selected_rows.select(
        "row", F.explode(F.sequence(F.lit(1), n_copies))
    ).select("row.*")


def prefilter_for_join(df: DataFrame, small_df: DataFrame, join_key: str) -> DataFrame:
    """Semi-join ``df`` to the materialized ``small_df`` ahead of an inner join, if its keys fit in a broadcast."""
    return (
        broadcast_semi_join(df, small_df, [join_key])
        if estimate_size(small_df.select(join_key)).fits_broadcast
        else df
    )


def deterministic_uniform(*seeds: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def drawn(df: DataFrame, approx_count: int, max_rows: int, *seeds: str) -> DataFrame:
    """Sample at most ``max_rows`` of about ``approx_count`` rows by hash, prefiltering to keep the final task small."""
    sample_key = deterministic_uniform(*seeds)
    return (
        df.where(sample_key * approx_count < 2 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def with_offset(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_cols: Sequence[str],
    sort_key: Column,
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Add the exclusive running total of ``weight`` per group, ordered by ``sort_key`` and then ``tiebreakers``.

    ``sort_key`` lies in [0, 1) and should be uniformly distributed. It splits each group into range buckets that are
    summed separately, so groups can be arbitrarily large. The result does not depend on the number of buckets.
    """
    n_buckets = PIECES_PER_TASK * get_shuffle_parallelism(df.sparkSession)
    bucketed = df.withColumn("_stretch", F.floor(sort_key * n_buckets))
    keys = [*group_cols, "_stretch"]
    bucket_totals = bucketed.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    running_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    bucket_offsets = bucket_totals.select(
        *keys, (running_total - F.col("_total")).alias("_start")
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_key, *tiebreakers)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum(weight).over(running_window) - weight
    return (
        bucketed.join(bucket_offsets.hint("shuffle_hash"), keys)
        .withColumn(output_col, offset)
        .drop("_stretch", "_start")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Return ``(text, label)`` for a hash-based sample of at most ``max_ids`` labelled document ids.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored.
    """
    valid_labels = labels.where(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(
            drawn(consistent_labels, consistent_labels.count(), max_ids, "doc_id")
        ),
        "doc_id",
    )
    return texts.select(sanitized_text().alias("text"), F.col("label").cast("int"))
