"""Exact row positions in event-time order, without a single-partition sort."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df
from remitwatch.functions.clock import day_of, seconds_since, time_array, time_literal
from remitwatch.operators.ranges import is_edge_sample, quantile_edges, with_edge_count
from remitwatch.operators.skew import num_splits_for

# Buckets per span in each refinement pass. Three passes narrow a day to microsecond resolution.
_PARTS = 8192


class Span(NamedTuple):
    """A time range from ``first`` to ``last``, inclusive, containing ``size`` rows."""

    first: datetime
    last: datetime
    size: int


class Instant(NamedTuple):
    time: datetime
    earlier_rows: int


class TimeHistogram:
    """Finds the event time at any row position in event-time order.

    It starts with daily row counts and iteratively refines only the spans that contain a requested
    position. Each pass filters on time, so the scan skips most of the data, and only counts are shuffled.
    """

    def __init__(self, df: DataFrame) -> None:
        self._times = df.select("event_time")
        self.spans = _count_spans(
            self._times.withColumn("part", day_of(F.col("event_time")))
        )
        self.size = sum(span.size for span in self.spans)

    def instants_at(self, positions: Sequence[int]) -> list[Instant]:
        """Return the event time at each zero-based position and the number of rows strictly before that time."""
        while True:
            offsets = [0, *accumulate(span.size for span in self.spans)]
            span_indices = [
                bisect_right(offsets, position) - 1 for position in positions
            ]
            to_refine = {
                self.spans[i]
                for i in span_indices
                if self.spans[i].first < self.spans[i].last
            }
            if not to_refine:
                return [Instant(self.spans[i].first, offsets[i]) for i in span_indices]
            self.spans = sorted(
                {*self.spans} - to_refine
                | {*_count_spans(self._parts(sorted(to_refine)))}
            )

    def _parts(self, spans: Sequence[Span]) -> DataFrame:
        """Filter to the event times in ``spans`` and assign each to an equal-width bucket of its span."""
        time = F.col("event_time")
        in_span = [
            time.between(time_literal(span.first), time_literal(span.last))
            for span in spans
        ]
        bucket_exprs = []
        for i, span in enumerate(spans):
            fraction = (
                seconds_since(time, span.first)
                / (span.last - span.first).total_seconds()
            )
            bucket_exprs.append(
                F.when(in_span[i], F.floor(fraction * (_PARTS - 1)) + i * _PARTS)
            )
        return self._times.where(reduce(or_, in_span)).withColumn(
            "part", F.coalesce(*bucket_exprs)
        )


def _count_spans(bucketed: DataFrame) -> list[Span]:
    counts = bucketed.groupBy("part").agg(
        F.min("event_time"), F.max("event_time"), F.count("*")
    )
    return sorted(Span(*row) for row in counts.drop("part").collect())


def with_time_positions(df: DataFrame, row_key: Column) -> DataFrame:
    """Add ``earlier_rows`` (equal for tied timestamps) and a unique, zero-based ``sort_position``.

    Rows are range-partitioned at approximate quantiles and numbered per range. A timestamp on a boundary
    gets its own range, salted by the unique ``row_key`` into one extra bucket per boundary it covers.
    """
    time, row_count = F.col("event_time"), df.count()
    num_ranges = num_splits_for(df.sparkSession, row_count)
    (quantiles,) = (
        df.where(is_edge_sample(num_ranges / max(row_count, 1)))
        .agg(quantile_edges(time, num_ranges))
        .first()
    )
    edges = time_array(quantiles or [])
    bucketed = with_edge_count(df, "_low", edges, time, num_ranges)
    bucketed = with_edge_count(
        bucketed, "_high", edges, time, num_ranges, inclusive=True
    )
    low, high = F.col("_low"), F.col("_high")
    bucketed = bucketed.withColumns(
        {"_range": low + high, "_part": F.pmod(F.xxhash64(row_key), high - low + 1)}
    )

    offsets, range_starts, offset = [], {}, 0
    for range_id, bucket, bucket_size in sorted(
        bucketed.groupBy("_range", "_part").count().collect()
    ):
        offsets.append(
            (range_id, bucket, range_starts.setdefault(range_id, offset), offset)
        )
        offset += bucket_size
    offsets_df = create_local_df(
        df.sparkSession,
        offsets,
        "_range int, _part bigint, _range_start bigint, _part_start bigint",
    )

    bucket = Window.partitionBy("_range", "_part")
    ranked = bucketed.withColumns(
        {
            "_rank": F.rank().over(bucket.orderBy(time)),
            "_number": F.row_number().over(bucket.orderBy(time, row_key)),
        }
    )
    return ranked.join(F.broadcast(offsets_df), ["_range", "_part"], "left").select(
        *df.columns,
        (F.col("_range_start") + F.col("_rank") - 1).alias("earlier_rows"),
        (F.col("_part_start") + F.col("_number") - 1).alias("sort_position"),
    )
