"""Read CSV files as a table of ``file_name``, ``line_no`` (1-based) and ``line_text``, one row per record."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitwatch.functions.csv_cells import closes_quote, opens_quote, stays_in_quote
from remitwatch.functions.summaries import Combiner, max_combiner, total
from remitwatch.operators.running import POSITION, Events, attach_prior_summaries
from remitwatch.operators.skew import broadcast_if_small
from remitwatch.storage import Scratch, session_settings

_LINE_KEYS = ["file_name", "line_no"]
_BLOCK_KEYS = ["file_name", "_block"]


def _scan_lines_with_order(
    spark: SparkSession, path: str, multi_line: bool
) -> DataFrame:
    """Scan raw lines. Spark splits large files into blocks, and ``_read_order`` is consecutive within each block.

    With ``multi_line``, only a line feed ends a line, since a carriage return may be part of a cell.
    """
    return spark.read.text(
        path, lineSep="\n" if multi_line else None, recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_read_order"),
        F.col("value").alias("line_text"),
    )


def _strip_line_ending(text: Column) -> Column:
    return (
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text")
    )


def read_lines(
    spark: SparkSession, path: str, scratch: Scratch, multi_line: bool = True
) -> DataFrame:
    """Read the files under ``path`` as numbered lines.

    With ``multi_line``, lines spanned by a quoted cell are merged into one row that takes the first line's number.

    Each block's line numbers are offset by the line count of the preceding blocks. Block boundaries may differ
    between scans, so the files are read only once and materialized in ``scratch``.
    """
    text = F.col("line_text")
    raw_lines, metrics = scratch.measured(
        _scan_lines_with_order(spark, path, multi_line),
        openers=F.count_if(opens_quote(text)),
    )
    blocks = raw_lines.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("size"), F.max("_read_order").alias("last")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("_block"))
    offsets = scratch.keep(
        blocks.select(*_BLOCK_KEYS, (last_line_no - F.col("last")).alias("_shift"))
    )
    lines = raw_lines.join(offsets, _BLOCK_KEYS).select(
        "file_name", F.expr("_read_order + _shift").alias("line_no"), text
    )
    if multi_line and metrics["openers"]:
        lines = _merge_multiline_records(lines, scratch)
    return lines.select(*_LINE_KEYS, _strip_line_ending(text))


def read_first_lines(
    spark: SparkSession, path: str, num_records: int, scratch: Scratch, multi_line: bool
) -> DataFrame:
    """Read at least the header and the first ``num_records`` records of each file, in the format of `read_lines`.

    Each task shuffles at most ``num_records + 1`` blank lines and as many non-blank lines per file. Falls back to
    a full read if a selected line leaves a quote open or a selected record is outside the file's first block.
    """
    text = F.col("line_text")
    is_blank = F.col("line_text").isin("", "\r")
    row_num = F.row_number().over(
        Window.partitionBy("file_name", is_blank).orderBy("_block", "_read_order")
    )
    head_df = (
        _scan_lines_with_order(spark, path, multi_line)
        .withColumn("_number", row_num)
        .where(f"_number <= {num_records + 1}")
    )
    ambiguous_count = F.count_if(
        (opens_quote(text) & multi_line) | (~is_blank & (F.col("_block") > 0))
    )
    with session_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": str(num_records + 1)}
    ):
        head_df, metrics = scratch.measured(head_df, unsure=ambiguous_count)
    if metrics["unsure"]:
        return read_lines(spark, path, scratch, multi_line)
    line_no = (
        F.col("_read_order")
        - F.min("_read_order").over(Window.partitionBy("file_name"))
        + 1
    )
    return head_df.where("_block = 0").select(
        "file_name", line_no.alias("line_no"), _strip_line_ending(text)
    )


def _merge_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge only properly closed multiline records, so that an unmatched quote does not corrupt other records."""
    line_no = F.explode(F.sequence("_first", "line_no")).alias("line_no")
    line_map = broadcast_if_small(
        scratch.keep(
            _find_record_boundaries(lines, scratch).select(
                "file_name", "_first", line_no
            )
        )
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged = (
        lines.join(line_map, _LINE_KEYS)
        .groupBy("file_name", "_first")
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return lines.join(line_map, _LINE_KEYS, "left_anti").union(merged)


def _find_record_boundaries(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the first (``_first``) and last (``line_no``) line number of each multiline record.

    If a line can neither continue nor close an open quoted cell, the opening quote is treated as unmatched and the
    line is parsed as a new record. Most lines therefore *reset* the quote state, regardless of earlier lines. The
    exception is a line that could both open and close a cell: it *toggles* the state, so an odd number of toggles
    inverts the state set by the last reset.
    """
    text = F.col("line_text")
    line_no = F.col("line_no")
    opens, closes, continues, in_quote = map(
        F.col, ("opens", "closes", "stays", "inside")
    )
    quote_flags = {
        "opens": opens_quote(text),
        "closes": closes_quote(text),
        "stays": stays_in_quote(text),
    }
    quote_lines = scratch.keep(
        lines.withColumns(quote_flags).where(opens | ~continues).drop("line_text")
    )

    def with_prior_agg(
        df: DataFrame, events: DataFrame, keys: list[str], value: Column, agg: Combiner
    ) -> DataFrame:
        history = Events(
            events.select(*keys, line_no.alias(POSITION), value.alias("earlier")),
            keys,
            {"earlier": agg},
        )
        return scratch.keep(
            attach_prior_summaries(df.drop("earlier"), line_no, history)
        )

    resets = quote_lines.where(~(opens & closes))
    candidates = with_prior_agg(
        quote_lines.where(opens | closes),
        resets,
        ["file_name"],
        F.struct(line_no, opens),
        max_combiner,
    )
    candidates = candidates.withColumns(
        {
            "settled_at": F.col("earlier.line_no"),
            "was_open": F.expr("earlier.opens <=> true"),
        }
    )
    candidates = with_prior_agg(
        candidates,
        candidates.where(opens & closes),
        ["file_name", "settled_at"],
        F.lit(1),
        total,
    )
    candidates = candidates.withColumn(
        "inside", F.col("was_open") != (F.col("earlier") % 2 == 1)
    )
    starts = candidates.where(opens & ~(in_quote & (continues | closes)))
    ends = with_prior_agg(
        candidates.where(closes & in_quote),
        starts,
        ["file_name"],
        line_no,
        max_combiner,
    )
    return ends.select(*_LINE_KEYS, F.col("earlier").alias("_first"))
