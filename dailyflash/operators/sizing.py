"""Intermediate sets written once, so Spark plans joins with their real size.

Spark estimates a filtered or aggregated scan of a large table as large as the
table itself, and would shuffle the large partner of every join with it. An
intermediate that is written to shared storage and read back has the size of its
files instead. Spark then broadcasts it if it is below
``spark.sql.autoBroadcastJoinThreshold`` and plans a shuffle join when it is not,
so the size check and the fallback are Spark's own. AQE's runtime conversion
cannot do this: by the time it sees the small side, the large side has already
been written to the shuffle.

Each call has a folder of its own, so a later build never meets the rows of an
earlier one, and a lost executor loses none of them.

Where an intermediate is too large to broadcast, a bit for each of its keys still is
small enough. :func:`possible_matches` uses these bits to leave out most rows of the
large partner before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint storage and read back."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Below this many rows Spark broadcasts an intermediate itself. The bits of a larger one take 8 MB at most.
FEW_ROWS, MOST_BITS = 10_000, 26


def possible_matches(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` may be in the stored set ``wanted``: all that are, and few others."""
    many = wanted.count()
    return table if many < FEW_ROWS else _matched(table, key, wanted, many, "left_semi")


def split_by_match(table: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` in two: rows whose ``key`` may be in the stored set ``wanted``, and rows whose key is not."""
    many = wanted.count()
    return _matched(table, key, wanted, many, "left_semi"), _matched(table, key, wanted, many, "left_anti")


def _matched(table: DataFrame, key: str, wanted: DataFrame, many: int, how: str) -> DataFrame:
    place = F.pmod(F.xxhash64(key), F.lit(1 << min(MOST_BITS, many.bit_length() + 4)))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(63).cast("int"))
    known = F.broadcast(wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    return table.join(known, (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), how)
