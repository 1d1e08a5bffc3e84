"""Order selection: reportable statuses, reporting windows and the window's order set."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import ReportWindow, ntz, window_date
from ..rules import DEFAULT_RULES, ReportRules
from ..sources.schemas import ORDER_DATE_COLUMN
from ..sources.tables import SourceTables

ORDER_COLUMNS = ("order_no", "order_status", "order_confirmed_datetime", "region_code", "brand_code")


def stack_feeds(frames: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Tables of several feeds stacked, with the feed's name in a leading ``feed`` column.

    A column only some feeds have (the optional date partition column of the
    order tables) is NULL for the others.
    """
    tagged = [df.select(F.lit(feed).alias("feed"), *df.columns) for feed, df in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def all_orders(sources: SourceTables) -> DataFrame:
    """Order rows of every feed as stored, repeats kept, with a ``feed`` column."""
    return stack_feeds((ft.feed, ft.orders) for ft in sources.feeds)


def all_order_details(sources: SourceTables) -> DataFrame:
    """Order detail rows of every feed as stored, with a ``feed`` column."""
    return stack_feeds((ft.feed, ft.details) for ft in sources.feeds)


def reportable_orders(orders: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders whose status is exactly one of the reportable statuses; case and spaces count, NULL is out."""
    return orders.where(F.col("order_status").isin(*rules.reportable_statuses))


def confirmed_between(orders: DataFrame, start, end) -> DataFrame:
    """Orders confirmed from ``start`` to ``end``, both inclusive, to the microsecond; NULL times are out.

    The column is compared bare against literals, so the range reaches the Parquet
    scan. Order tables stored partitioned by the UTC confirmation date are also
    filtered on that column, so only the partitions of the dates in the range are read.
    """
    in_range = orders.where(F.col("order_confirmed_datetime").between(ntz(start), ntz(end)))
    if ORDER_DATE_COLUMN not in orders.columns:
        return in_range
    day = F.col(ORDER_DATE_COLUMN)
    first, last = F.lit(start.date()), F.lit(end.date())
    return in_range.where(day.isNull() | day.between(first, last))


def in_windows(orders: DataFrame, windows: Iterable[ReportWindow] | None,
               rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Orders inside the given reporting windows, with the ``window_date`` each falls in.

    ``None`` keeps every order that falls in some window. The span of all windows
    is applied as a plain range on the stored column first, for scan pushdown.
    """
    ts = F.col("order_confirmed_datetime")
    if windows is None:
        return orders.withColumn("window_date", window_date(ts, rules)).where(F.col("window_date").isNotNull())
    windows = sorted(set(windows), key=lambda w: w.window_date)
    if not windows:
        raise ValueError("at least one reporting window is needed")
    spanned = confirmed_between(orders, windows[0].start, windows[-1].end)
    if len(windows) == 1:
        return spanned.withColumn("window_date", F.lit(windows[0].window_date))
    dates = [w.window_date for w in windows]
    return spanned.withColumn("window_date", window_date(ts, rules)).where(F.col("window_date").isin(*dates))


def eligible_orders(orders: DataFrame, windows: Iterable[ReportWindow] | None,
                    rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Reportable orders confirmed inside the windows, repeats kept, with ``window_date``."""
    return in_windows(reportable_orders(orders, rules), windows, rules)


def window_order_set(eligible: DataFrame) -> DataFrame:
    """Eligible order rows collapsed to distinct rows with a ``copies`` count.

    Repeated order rows multiply everything joined to them. Counting them first
    keeps one row per distinct order row through every join, however many copies
    a hot order has; measures are weighted by ``copies`` instead.
    """
    keys = ["feed", "window_date", *ORDER_COLUMNS]
    return eligible.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


# Largest number of copies of one counted row that one task expands (see expand_copies).
EXPANSION_CHUNK = 10_000


def expand_copies(df: DataFrame, copies: str = "copies", chunk: int = EXPANSION_CHUNK) -> DataFrame:
    """One row per copy of each row of a counted set (the inverse of the count).

    Each counted row is cut into chunks of at most ``chunk`` copies (one chunk
    for nearly every row), and the chunks are spread over partitions before
    they are expanded, so a hot order repeated millions of times is written by
    many tasks instead of one. The shuffle moves the counted rows, not the copies.
    """
    c = F.col(copies)
    columns = [x for x in df.columns if x != copies]
    pieces = (df.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                           ((c - 1) / chunk).cast("bigint"))))
              .withColumn("_size", F.least(F.lit(chunk).cast("bigint"), c - F.col("_piece") * chunk)))
    spread = pieces.repartition(F.col("_piece"), *[F.col(x) for x in columns])
    return (spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_size").cast("int"))))
            .select(*columns))


def order_multiplicity(order_set: DataFrame) -> DataFrame:
    """Per feed, window and order number: how many eligible order rows there are."""
    return order_set.groupBy("feed", "window_date", "order_no").agg(F.sum("copies").alias("copies"))
