"""Exact running aggregates that do not require all rows of a key to fit in one task.

Each hot key is range-partitioned into contiguous splits. Each split is processed in its own window partition,
starting from a carry-in row that summarises all preceding splits.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from remitwatch.frames import union_all
from remitwatch.functions.summaries import Combiner, merge_summaries, total
from remitwatch.operators.ranges import RANGE_ID, find_key_ranges
from remitwatch.operators.skew import (
    PIECE,
    PIECES,
    ROW_HASH,
    HotKeys,
    find_hot_keys,
    num_tasks_for_memory,
    with_row_hash,
)

POSITION = "_position"
_IS_EVENT = "_is_event"


@dataclass(frozen=True)
class Events:
    """Event rows with ``keys``, a `POSITION` and one summary column for each entry of ``combiners``.

    ``crowded`` indicates that many of a key's events share a position, making pre-aggregation worthwhile.
    ``sources`` are DataFrames with the same keys and positions that are cheaper to scan for hot keys.
    ``backwards`` lists the summaries that cover events at or after a row's position instead of before it.
    """

    rows: DataFrame
    keys: Sequence[str]
    combiners: Mapping[str, Combiner]
    crowded: bool = False
    sources: Sequence[DataFrame] = ()
    backwards: Sequence[str] = ()

    def only(self, condition: Column) -> "Events":
        return replace(self, rows=self.rows.where(condition))

    def one_way(self, backwards: bool) -> "Events":
        """Return a copy with only the combiners for the given direction."""
        selected = {
            name: combiner
            for name, combiner in self.combiners.items()
            if (name in self.backwards) == backwards
        }
        return replace(self, combiners=selected)

    def points(self) -> DataFrame:
        """Aggregate the events to one row per key and position."""
        return self.rows.groupBy(*self.keys, POSITION).agg(
            *merge_summaries(self.combiners)
        )


def attach_prior_summaries(
    df: DataFrame, position: Column, *histories: Events
) -> DataFrame:
    """For each history, add summaries of the events with the row's key that occur strictly before ``position``.

    Rows and events are unioned and sorted into one timeline, rows first on ties, so the cost scales with
    the sum of their sizes rather than the product. No two histories may have the same keys.
    """
    result = with_row_hash(df).withColumn(POSITION, position)
    keyed_inputs = [
        (input_df, events.keys)
        for events in histories
        for input_df in (result, *(events.sources or [events.rows]))
    ]
    spark = df.sparkSession
    hot_key_sets = find_hot_keys(*keyed_inputs)
    for events, hot_keys, ranges in zip(
        histories,
        hot_key_sets,
        find_key_ranges(keyed_inputs, POSITION, hot_key_sets),
        strict=True,
    ):
        forward_events = events.one_way(backwards=False)
        backward_events = events.one_way(backwards=True)
        if ranges:
            result, keys = (
                ranges.assign(result, spread_ties=True),
                ranges.busy.piece_keys,
            )
            hot_key_events = ranges.assign(events.only(hot_keys.holds_row()).rows)
            carry_in_df = _carry_in_summaries(hot_key_events, forward_events)
            if events.backwards:
                carry_in_df = union_all(
                    [
                        carry_in_df,
                        _reverse_split_order(
                            _carry_in_summaries(
                                _reverse_split_order(hot_key_events), backward_events
                            )
                        ),
                    ]
                )
            preaggregated_df = (
                events.points()
                if events.crowded
                else _preaggregate_hot_keys(events, hot_keys)
            )
            event_rows = union_all([ranges.assign(preaggregated_df), carry_in_df])
        else:
            event_rows = events.points() if events.crowded else events.rows
            keys = events.keys
        tagged_dfs = result.withColumn(_IS_EVENT, F.lit(False)), event_rows.withColumn(
            _IS_EVENT, F.lit(True)
        )
        timeline = union_all(tagged_dfs)
        num_partitions = num_tasks_for_memory(spark, hot_keys.rows)
        if num_partitions > spark.sparkContext.defaultParallelism:
            timeline = timeline.repartition(num_partitions, *keys)
        windowed_df = _merge_over_window(
            timeline, forward_events.combiners, _so_far(keys, POSITION, _IS_EVENT)
        )
        if events.backwards:
            needs_backward_pass = F.greatest(
                ~F.col(_IS_EVENT), *map(F.isnotnull, events.backwards)
            )
            backward_window = _so_far(
                keys, F.desc_nulls_first(POSITION), F.desc(_IS_EVENT)
            )
            windowed_df = _merge_over_window(
                windowed_df.where(needs_backward_pass),
                backward_events.combiners,
                backward_window,
            )
        result = windowed_df.where(~F.col(_IS_EVENT)).drop(_IS_EVENT, PIECE, PIECES)
    return result.drop(ROW_HASH, POSITION)


def attach_prior_sums(
    df: DataFrame, position: Column, sums_by_key: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Like `attach_prior_summaries`, but the input rows are also the events, so they are sorted once, not twice.

    ``position`` must be an integer. ``sums_by_key`` maps each key column to the named expressions to sum over
    prior rows with the same key.
    """
    positioned_df = result = with_row_hash(df).withColumn(POSITION, position)
    keyed_inputs = [(positioned_df, [key]) for key in sums_by_key]
    spark = df.sparkSession
    hot_key_sets = find_hot_keys(*keyed_inputs)
    for (key, values), hot_keys, ranges in zip(
        sums_by_key.items(),
        hot_key_sets,
        find_key_ranges(keyed_inputs, POSITION, hot_key_sets),
    ):
        keys, num_partitions = [key], num_tasks_for_memory(spark, hot_keys.rows)
        if ranges:
            result, keys = ranges.assign_stretches(result), [key, RANGE_ID, PIECE]
        if num_partitions > spark.sparkContext.defaultParallelism:
            result = result.repartition(num_partitions, *keys)
        result = result.withColumns(
            {name: _sum_before(value, keys, POSITION) for name, value in values.items()}
        )
        if ranges:
            hot_key_rows = ranges.assign_stretches(
                positioned_df.where(hot_keys.holds_row())
            )
            result = _add_prior_range_sums(result, hot_key_rows, key, values)
    return result.drop(ROW_HASH, POSITION)


def _sum_before(value: Column, keys: Sequence[str], order_col: str) -> Column:
    """Sum ``value`` over the key's rows with a strictly smaller integer ``order_col``. Nulls sort first."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(
        F.when(F.isnotnull(order_col), F.sum(value).over(prior_window)), F.lit(0)
    )


def _add_prior_range_sums(
    df: DataFrame, hot_key_rows: DataFrame, key: str, values: Mapping[str, Column]
) -> DataFrame:
    """Add the totals of preceding ranges, computed from ``hot_key_rows``, to each row's within-range sums."""
    totals = hot_key_rows.groupBy(key, RANGE_ID).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    join_key = F.struct(key, RANGE_ID)
    prior_sums = (
        _sum_before(F.col(name), [key], RANGE_ID).alias(name) for name in values
    )
    offsets_df = totals.select(
        join_key.alias("_of_stretch"), F.struct(*prior_sums).alias("_opening")
    )
    return (
        df.join(F.broadcast(offsets_df), join_key == F.col("_of_stretch"), "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_opening")[name], F.lit(0))
                for name in values
            }
        )
        .drop("_of_stretch", "_opening", RANGE_ID, PIECE)
    )


def _preaggregate_hot_keys(events: Events, hot_keys: HotKeys) -> DataFrame:
    """Aggregate events by position for hot keys only. All other events pass through without a shuffle."""
    return union_all(
        [
            events.only(hot_keys.holds_row()).points(),
            events.only(~hot_keys.holds_row()).rows,
        ]
    )


def _carry_in_summaries(split_df: DataFrame, events: Events) -> DataFrame:
    """Build one carry-in event per hot key split. It has no position and summarises the preceding splits."""
    next_nonempty_split = F.lead(PIECE).over(
        Window.partitionBy(*events.keys).orderBy(PIECE)
    )
    cumulative_df = _merge_over_window(
        _summarise_splits(split_df, events),
        events.combiners,
        _so_far(events.keys, PIECE),
    )
    spans_df = cumulative_df.withColumn(
        "_last_served", F.coalesce(next_nonempty_split, PIECES)
    )
    return spans_df.withColumn(
        PIECE, F.explode(F.sequence(F.col(PIECE) + 1, "_last_served"))
    ).drop("_last_served")


def _reverse_split_order(split_df: DataFrame) -> DataFrame:
    """Renumber each key's splits in reverse order."""
    return split_df.withColumn(PIECE, F.col(PIECES) - 1 - F.col(PIECE))


def _summarise_splits(split_df: DataFrame, events: Events) -> DataFrame:
    hot_key_rows = split_df.where(F.col(PIECES) > 1)
    return hot_key_rows.groupBy(*events.keys, PIECES, PIECE).agg(
        *merge_summaries(events.combiners)
    )


def _so_far(keys: Sequence[str], *order_cols: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _merge_over_window(
    df: DataFrame, combiners: Mapping[str, Combiner], window: WindowSpec
) -> DataFrame:
    """Replace each summary column with the result of applying its combiner over ``window``.

    The aggregates are projected to temporary columns first, since Spark re-evaluates a window expression
    each time it is referenced.
    """
    temp_cols, merged_cols = {}, {}
    for name, combiner in combiners.items():
        window_aggs = {
            f"_{name}_{i}": agg.over(window)
            for i, agg in enumerate(combiner.aggregates(F.col(name)))
        }
        temp_cols |= window_aggs
        merged_cols[name] = combiner.finish(*map(F.col, window_aggs))
    return df.withColumns(temp_cols).withColumns(merged_cols).drop(*temp_cols)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    columns: Sequence[str],
    preaggregated: bool = False,
) -> DataFrame:
    """Return one row per key and distinct `POSITION`, with three sums for each of ``columns``.

    ``x`` is the sum at that position, ``x_so_far`` the cumulative sum up to and including it, and
    ``x_overall`` the total for the key. Set ``preaggregated`` to skip a shuffle when the input already has
    one row per key and position.
    """
    positioned_df = df.select(*keys, position.alias(POSITION), *columns)
    events = Events(positioned_df, keys, dict.fromkeys(columns, total))
    (ranges,) = find_key_ranges([(positioned_df, keys)], POSITION)
    position_totals = positioned_df if preaggregated else events.points()
    if ranges is None:
        return _with_window_sums(position_totals, keys, POSITION, columns)

    position_totals = ranges.assign(position_totals)
    split_keys = ranges.busy.piece_keys
    sum_cols = {
        f"{name}_{suffix}": name for name in columns for suffix in ("so_far", "overall")
    }
    join_key = F.struct(*split_keys)
    offsets_df = _with_window_sums(
        _summarise_splits(ranges.assign(positioned_df), events), keys, PIECE, columns
    ).select(
        join_key.alias("_of_piece"),
        F.struct(
            *(
                (F.col(name) - F.col(source_col)).alias(name)
                for name, source_col in sum_cols.items()
            )
        ).alias("_others"),
    )
    return (
        _with_window_sums(position_totals, split_keys, POSITION, columns)
        .join(F.broadcast(offsets_df), join_key == F.col("_of_piece"), "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(F.col("_others")[name], F.lit(0))
                for name in sum_cols
            }
        )
        .drop("_of_piece", "_others", PIECE, PIECES)
    )


def _with_window_sums(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    cumulative_window = _so_far(keys, order_col)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{name}_so_far": F.sum(name).over(cumulative_window) for name in columns}
        | {f"{name}_overall": F.sum(name).over(unbounded_window) for name in columns}
    )
