"""Small, fully synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitwatch.frames import create_local_df

SYLLABLES = "ba be bi ko ku la le lo ma mi na ne no ra ri ru sa se ta ti".split()

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "row_key",
    "fields",
    "repeats",
    "posting_key",
    "label",
    "size",
    "count",
    "KEPT",
    "a.b",
    "x`y",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add conflicting columns set to their own names, a null column and a map, which Spark cannot hash or compare."""
    extra_columns = {
        "nothing": F.lit(None).cast("int"),
        "tags": F.create_map(F.lit("a"), F.lit(1)),
    }
    return docs_df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS} | extra_columns
    )


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Build rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, Unicode and long texts."""
    rng = random.Random(11)
    duplicate_text = generate_text(rng, 120)
    null_id_text = generate_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f"),
        (9004, "é🎁 ぬ x y\x00z\x1c"),
        (9005, generate_text(rng, long_text_words)),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_text(rng, 70)),
        (None, null_id_text),
        (9007, null_id_text),
        (None, generate_text(rng, 60)),
        (None, None),
    ]
