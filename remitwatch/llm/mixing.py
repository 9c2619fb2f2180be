"""Mix sources to target weights using a low-discrepancy schedule.

Each source is shuffled once per epoch and split into blocks with a fixed word count. Slot ``n`` is assigned to
the source whose subinterval of [0, 1) contains the fractional part of ``n`` times the golden ratio, and a source's
k-th slot gets its k-th block. Any contiguous range of slots therefore stays close to the target weights, whereas
independent random sampling converges slowly. The source table is also a DataFrame, so it can be of any size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitwatch.llm.rows import (
    ROW_KEY,
    tiebreak_order,
    replicate_rows,
    row_key,
    deterministic_uniform,
    sanitized_text,
    with_offset,
)
from remitwatch.llm.texts import word_count
from remitwatch.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    get_shuffle_parallelism,
)
from remitwatch.storage import Scratch

GOLDEN_RATIO_CONJUGATE = (math.sqrt(5) - 1) / 2

# Null-safe join key: wrapping the source in a struct lets null sources match.
_SOURCE_KEY = "source_key"


@dataclass(frozen=True)
class MixSettings:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``most_epochs`` caps the epochs per source."""

    budget: float = 1.5
    most_epochs: float = 2.0
    block_words: int = 1024
    seed: int = 0


def _with_source_key(df: DataFrame) -> DataFrame:
    return df.withColumn(_SOURCE_KEY, F.struct("source")).drop("source")


def running_total_by_name(
    sources: DataFrame, output_col: str, weight: Column
) -> DataFrame:
    """Add the exclusive running total of ``weight``, ordered by source name (code point order, nulls last)."""
    ordered = sources.orderBy(F.asc_nulls_last("source")).withColumn(
        "_order", F.monotonically_increasing_id()
    )
    materialized, metrics = Scratch(sources.sparkSession, "sources").measured(
        ordered, last=F.max("_order")
    )
    relative_position = F.col("_order") / ((metrics["last"] or 0) + 1)
    return with_offset(
        materialized, output_col, weight, [], relative_position, ["_order"]
    ).drop("_order")


def golden_ratio_sequence(slot: Column) -> Column:
    """Return the fractional part of ``slot`` times the golden ratio.

    The high and low bits are multiplied separately to avoid precision loss for large slots.
    """
    high = F.shiftright(slot, 20)
    low = slot.bitwiseAND((1 << 20) - 1)
    return (
        high * (GOLDEN_RATIO_CONJUGATE * (1 << 20) % 1) + low * GOLDEN_RATIO_CONJUGATE
    ) % 1


def _assign_slots(allocations: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``, where each source has ``blocks`` blocks starting at ``first_block``."""
    spark = allocations.sparkSession
    num_sources, total_blocks = allocations.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    # Look up the cumulative weights with a binned range join, using about one bin per source.
    bin_width = total_blocks // max(num_sources, 1) + 1
    start = F.col("first_block")
    end = F.col("first_block") + F.col("blocks")
    bin_id = F.explode(
        F.sequence(F.floor(start / bin_width), F.floor((end - 1) / bin_width))
    )
    bins = broadcast_if_small(
        allocations.select("first_block", "blocks", bin_id.alias("cell"))
    )
    slots = spark.range(
        0, total_blocks, numPartitions=get_shuffle_parallelism(spark)
    ).toDF("slot")
    point = F.floor(golden_ratio_sequence(F.col("slot")) * total_blocks)
    assigned_slots = slots.join(
        bins,
        (F.floor(point / bin_width) == F.col("cell"))
        & (start <= point)
        & (point < end),
    )
    ranked_slots = with_offset(
        assigned_slots,
        "rank",
        F.lit(1),
        ["first_block"],
        F.col("slot") / max(total_blocks, 1),
    )
    filled_slots = ranked_slots.where("rank < blocks").select(
        (start + F.col("rank")).alias("block"), "slot"
    )
    # A source may get slightly more or fewer slots than blocks. Extra slots stay empty; unassigned blocks go last.
    blocks = slots.toDF("block").join(filled_slots, "block", "left")
    return blocks.withColumn("slot", F.coalesce("slot", total_blocks + F.col("block")))


class Corpus:
    """Documents with a ``source`` column and precomputed word counts (split on ASCII whitespace).

    Null is treated as a regular source. Texts without words have size 0 and are never sampled. Duplicate rows are
    all counted and shuffled as separate rows. Extra columns are only used to break ties.
    """

    def __init__(self, docs: DataFrame) -> None:
        self._docs = docs
        self._scratch = Scratch(docs.sparkSession, "mix")
        self._rows = self._scratch.keep(
            docs.select(
                row_key(docs),
                F.monotonically_increasing_id().alias("row"),
                F.xxhash64("doc_id", "text").alias("draw"),
                "source",
                word_count(sanitized_text()).alias("size"),
            )
        )
        self.sources = self._scratch.keep(
            self._rows.groupBy("source").agg(F.sum("size").alias("source_size"))
        )

    def targets(
        self, weights: DataFrame, settings: MixSettings = MixSettings()
    ) -> DataFrame:
        """Return each ``source`` with its ``source_size`` and ``target`` word count, given ``(source, weight)`` rows.

        The budget is allocated in proportion to weight. Any excess over a source's epoch cap is redistributed
        until no source exceeds its cap. Sources without a positive weight get a target of 0.
        """
        source_weights = (
            weights.where("weight > 0")
            .groupBy("source")
            .agg(F.sum("weight").cast("double").alias("weight"))
        )
        weighted = (
            _with_source_key(self.sources)
            .join(_with_source_key(source_weights), _SOURCE_KEY, "left")
            .fillna(0, ["weight"])
        )
        sources, metrics = self._scratch.measured(weighted, words=F.sum("source_size"))
        budget = settings.budget * (metrics["words"] or 0)
        max_words = float(settings.most_epochs) * F.col("source_size")
        weight = F.col("weight")

        words_per_weight = 0.0
        while True:
            is_capped = max_words <= words_per_weight * weight
            aggregates = F.sum(F.when(is_capped, max_words)), F.sum(
                F.when(~is_capped, weight)
            )
            capped_words, uncapped_weight = (
                sources.where(weight > 0).agg(*aggregates).first()
            )
            next_words_per_weight = (
                (budget - (capped_words or 0)) / uncapped_weight
                if uncapped_weight
                else 0.0
            )
            if next_words_per_weight <= words_per_weight:
                target = F.least(max_words, words_per_weight * weight).alias("target")
                return sources.select(f"{_SOURCE_KEY}.source", "source_size", target)
            words_per_weight = next_words_per_weight

    def schedule(
        self, targets: DataFrame, settings: MixSettings = MixSettings()
    ) -> DataFrame:
        """Build the mixing schedule, to be read in order of ``slot`` and ``slot_offset``.

        Each row is a document segment within one block: ``words`` words starting at ``first_word``, for a given
        ``epoch``. Each source contributes its target word count, rounded down; only its last block can be partial.
        """
        block_size = settings.block_words
        quotas = targets.select(
            "source", "source_size", F.floor("target").alias("quota")
        ).where("quota > 0")
        block_counts = quotas.withColumn("blocks", F.ceil(F.col("quota") / block_size))
        allocations = self._scratch.keep(
            running_total_by_name(block_counts, "first_block", F.col("blocks"))
        )

        eligible_rows = self._with_source_columns(self._rows, allocations).where(
            "size > 0 AND quota > 0"
        )
        epoch_rows = eligible_rows.withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) DIV source_size"))),
        )
        shuffle_key = deterministic_uniform("draw", "epoch", F.lit(settings.seed))
        row_offsets = with_offset(
            epoch_rows,
            "start",
            F.col("size"),
            ["first_block", "epoch"],
            shuffle_key,
            [*tiebreak_order(), "row"],
        )
        start = F.col("epoch") * F.col("source_size") + F.col("start")
        end = F.least(start + F.col("size"), "quota")
        block_rank = F.explode(
            F.sequence(F.floor(start / block_size), F.floor((end - 1) / block_size))
        )
        segments = (
            row_offsets.where(start < end)
            .withColumn("rank", block_rank)
            .withColumn("block", F.expr("first_block + rank"))
        )
        block_start = F.col("rank") * block_size
        return segments.join(_assign_slots(allocations), "block").select(
            "slot",
            F.greatest(start - block_start, F.lit(0)).alias("slot_offset"),
            f"{_SOURCE_KEY}.source",
            f"{ROW_KEY}.doc_id",
            "epoch",
            F.greatest(block_start - start, F.lit(0)).alias("first_word"),
            (
                F.least(end, block_start + block_size) - F.greatest(start, block_start)
            ).alias("words"),
            "size",
            ROW_KEY,
            "row",
        )

    def usage(self, targets: DataFrame, schedule: DataFrame) -> DataFrame:
        """Return each input row's ``size``, source size and target, scheduled words (``taken``) and ``first_slot``."""
        row_usage = schedule.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = (
            self._with_source_columns(self._rows, targets)
            .join(row_usage, "row", "left")
            .fillna(0, ["taken"])
        )
        output_cols = (
            f"{ROW_KEY}.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            f"{_SOURCE_KEY}.source",
            "first_slot",
        )
        return joined.select(*output_cols)

    def documents(self, schedule: DataFrame) -> DataFrame:
        """Return the scheduled documents as full input rows, one copy per epoch.

        A document truncated by its source's target is included if at least half of its words are scheduled.
        """
        epoch_usage = schedule.groupBy("row", "epoch", "size", ROW_KEY).agg(
            F.sum("words").alias("words")
        )
        return replicate_rows(
            self._docs, self._rows, epoch_usage.where("2 * words >= size")
        )

    @staticmethod
    def _with_source_columns(df: DataFrame, sources: DataFrame) -> DataFrame:
        return salted_left_join(
            _with_source_key(df),
            (broadcast_if_small(_with_source_key(sources)), [_SOURCE_KEY]),
        )
