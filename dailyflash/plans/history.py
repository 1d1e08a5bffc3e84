"""A stored history of all daily reports that keeps every version it ever had.

A version stores, in a folder of its own, what changed orders add to the items of their
reports and what they no longer add (see :mod:`dailyflash.plans.shares`). Windows without
such orders are not written. A report is the sum of its shares up to a version, so any
earlier version can be read back whole. A version is one row in a log. Appending the row
is the only commit, so a refresh that fails leaves the history as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import parse_wall_time
from ..operators.orders import ORDER_COLUMNS, all_orders
from ..operators.sizing import possible_matches, split_by_match, stored
from ..rules import DEFAULT_RULES, ReportRules
from ..sources.schemas import REPORT_SCHEMA
from ..sources.sinks import write_history
from ..sources.tables import SourceTables, read_sources, table_path
from ..session import fresh_folder
from ..streaming.sources import path_exists
from .report import flash_report_history
from .shares import SHARE_KEYS, counted_orders, item_shares, order_differences, report_rows, tables_of

ORDER_SCHEMA = "feed string, order_no string, order_status string, order_confirmed_datetime timestamp_ntz, region_code string, brand_code string"
CHANGE_SCHEMA = "change_id bigint, received_datetime timestamp_ntz, feed string, change_type string, " + ORDER_SCHEMA.removeprefix("feed string, ")
HISTORY_SCHEMA = T.StructType([T.StructField("window_date", T.DateType()), *REPORT_SCHEMA.fields])
SHARE_SCHEMA = T.StructType([
    *(HISTORY_SCHEMA[name] if name in HISTORY_SCHEMA.names else T.StructField(name, T.StringType()) for name in SHARE_KEYS),
    T.StructField("lines", T.LongType()), T.StructField("amount", T.DecimalType(38, 4)), T.StructField("item_quantity", T.LongType()),
    T.StructField("stock", T.LongType()), HISTORY_SCHEMA["updated_datetime"], T.StructField("number", T.IntegerType())])
ORDER = ["feed", "order_no"]
_LOG_SCHEMA = "number int, batch_id string, published timestamp_ntz, received string, version string, windows array<date>"
FIGURES = ("item_price", "item_quantity", "stock_quantity")
ITEM_KEYS = ("window_date", "business_date", "region_code", "brand_code", "g_department_code", "item_code", "l3_item_code", "item_name")


def versions(spark: SparkSession, folder: str) -> list[Row]:
    """The log of the history in ``folder``, oldest version first; one row for each batch taken up."""
    log = f"{folder}/versions"
    return sorted(spark.read.schema(_LOG_SCHEMA).parquet(log).collect(), key=lambda row: row.number) if path_exists(spark, log) else []


def stored_shares(spark: SparkSession, folder: str, log: list[Row]) -> DataFrame:
    """The shares that the given versions stored, with ``item``, a hash of the keys that a report row shows."""
    paths = [f"{folder}/reports/version={row.version}" for row in log if row.windows]
    rows = spark.read.schema(SHARE_SCHEMA).option("basePath", f"{folder}/reports").parquet(*paths) if paths else spark.createDataFrame([], SHARE_SCHEMA)
    return rows.withColumn("item", F.xxhash64(*ITEM_KEYS))


def summed(shares: DataFrame) -> DataFrame:
    """Shares added up per item, without items that have no line left; the stock is that of the last version."""
    last = lambda name: F.max_by(name, "number").alias(name)
    total = lambda name: F.sum(name).cast(shares.schema[name].dataType).alias(name)
    sums = shares.groupBy(*SHARE_KEYS).agg(*map(total, ("lines", "amount", "item_quantity")), last("stock"), last("updated_datetime"))
    return sums.where("lines != 0")


def published_by(log: list[Row], asked_at: dt.datetime | str | None) -> list[Row]:
    """The versions in ``log`` that readers had at ``asked_at`` (UTC wall time), or all."""
    return log if asked_at is None else [row for row in log if row.published <= parse_wall_time(asked_at)]


def read_history(spark: SparkSession, folder: str, asked_at: dt.datetime | str | None = None) -> DataFrame:
    """All reports as readers saw them at ``asked_at`` (UTC wall time), or now; no rows before the first version."""
    first, *later = [row for row in published_by(versions(spark, folder), asked_at) if row.windows] or [None]
    if first is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    shares = stored_shares(spark, folder, [first])
    if later:
        # Only items that later versions may have changed are added up again.
        changes = stored_shares(spark, folder, later)
        changed, same = split_by_match(shares, "item", changes)
        columns = [*SHARE_KEYS, "lines", "amount", "item_quantity", "stock", "updated_datetime"]
        shares = same.select(columns).union(summed(changed.union(changes)).select(columns))
    return report_rows(shares).select(HISTORY_SCHEMA.fieldNames())


def take_up(spark: SparkSession, batch: DataFrame, batch_id: str, folder: str, shares: Callable[[list[str], str], DataFrame],
            published: dt.datetime | str | None) -> DataFrame:
    """Store ``batch`` and what it changes in the reports, and return the history.

    ``shares`` gives these changes from the places of the earlier batches and of this one.
    A batch that is in the log already changes nothing.
    """
    log = versions(spark, folder)
    if batch_id not in {row.batch_id for row in log}:
        # New folders for each attempt: what a failed one left behind is never listed.
        attempt, earlier = uuid.uuid4().hex, [row.received for row in log]
        received, reports = f"{folder}/received/{attempt}", f"{folder}/reports/version={attempt}"
        batch.write.parquet(received)
        write_history(shares(earlier, received).withColumn("number", F.lit(len(log))), reports)
        windows = sorted(row.window_date for row in spark.read.schema(SHARE_SCHEMA).parquet(reports).select("window_date").distinct().collect())
        entry = (len(log), batch_id, parse_wall_time(published), received, attempt, windows)
        spark.createDataFrame([entry], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return read_history(spark, folder)


def changed_shares(sources: SourceTables, before: DataFrame, after: DataFrame, rules: ReportRules) -> DataFrame:
    """What the reports gain and lose when order rows ``after`` take the place of ``before``."""
    orders = order_differences(counted_orders(before, None, rules), counted_orders(after, None, rules))
    return item_shares(orders, tables_of(orders, sources), rules)


def rows_of(orders: DataFrame, named: DataFrame) -> DataFrame:
    """Rows of ``orders`` that belong to the stored set of orders ``named``."""
    return possible_matches(orders, "order_no", named).join(named, ORDER, "left_semi")


def add_order_batch(spark: SparkSession, sources: SourceTables, batch: DataFrame, batch_id: str, folder: str,
                    rules: ReportRules = DEFAULT_RULES, published: dt.datetime | str | None = None) -> DataFrame:
    """Take up a batch of order rows (with their ``feed``) and restate the windows they belong to.

    ``folder`` holds the history and the order rows received so far. Only windows with
    new order rows are written to, and only lines of the orders in the batch are read
    again; the lines of earlier orders have to stay as they were. A batch that failed
    can be run again under its id, and one that is done changes nothing. Returns the
    whole history, which is empty while no order is eligible.
    """
    def shares(earlier: list[str], received: str) -> DataFrame:
        new = spark.read.schema(ORDER_SCHEMA).parquet(received)
        old = rows_of(spark.read.schema(ORDER_SCHEMA).parquet(*earlier), stored(new.select(ORDER).distinct(), "named-orders")) if earlier else new.limit(0)
        return changed_shares(sources, old, old.union(new), rules)

    return take_up(spark, batch.select("feed", *ORDER_COLUMNS), batch_id, folder, shares, published)


def changed_orders(sources: SourceTables, changes: DataFrame, named: DataFrame | None = None) -> DataFrame:
    """Orders of all feeds after ``changes``: of an order's changes only the one with the greatest id counts.

    It takes the place of all rows of the order, or removes them if its type is ``D``.
    Orders without a change keep their rows, repeats included. With ``named``, a stored
    set of orders, only these are returned.
    """
    orders, feeds = all_orders(sources).select("feed", *ORDER_COLUMNS), [ft.feed for ft in sources.feeds]
    if named is not None:
        orders, changes = rows_of(orders, named), rows_of(changes, named)
    last = changes.where(F.col("feed").isin(feeds)).groupBy(*ORDER).agg(F.max_by(F.struct("change_type", *ORDER_COLUMNS[1:]), "change_id").alias("last"))
    last = stored(last.select(*ORDER, "last.*"), "last-changes")
    kept = orders.join(last.select(ORDER), ORDER, "left_anti")
    return kept.union(last.where("change_type is null or change_type != 'D'").select(kept.columns))


def add_change_batch(spark: SparkSession, sources: SourceTables, batch: DataFrame, batch_id: str, folder: str,
                     rules: ReportRules = DEFAULT_RULES, published: dt.datetime | str | None = None) -> DataFrame:
    """Take up a batch of order changes and restate the windows that orders left, joined or changed in.

    The first batch, which may be empty, also sets up the history of all orders in
    ``sources``, which have to stay as they are. Runs again as :func:`add_order_batch`
    does. Returns the whole history.
    """
    names = [part.split()[0] for part in CHANGE_SCHEMA.split(", ")]
    changes = lambda places: spark.read.schema(CHANGE_SCHEMA).parquet(*places)

    def shares(earlier: list[str], received: str) -> DataFrame:
        if not earlier:
            return item_shares(counted_orders(changed_orders(sources, changes([received])), None, rules), sources, rules)
        named = stored(changes([received]).select(ORDER).distinct(), "named-orders")
        before, after = (changed_orders(sources, changes(places), named) for places in (earlier, [*earlier, received]))
        return changed_shares(sources, before, after, rules)

    return take_up(spark, batch.select(names), batch_id, folder, shares, published)


def history_of_changes(spark: SparkSession, source_dir: str, folder: str | None = None, rules: ReportRules = DEFAULT_RULES) -> str:
    """Folder of a stored history that took up the order changes day by day.

    The version of a day is published at the midnight that ends it; the first one,
    published when the first day begins, holds the reports before any change.
    """
    folder = folder or fresh_folder(spark, "report-history")
    sources, changes = read_sources(spark, source_dir), spark.read.schema(CHANGE_SCHEMA).parquet(table_path(source_dir, "oms_core_order_change"))
    day = F.to_date("received_datetime")
    days = [row.day for row in changes.select(day.alias("day")).distinct().orderBy("day").collect()]
    midnight = lambda date: dt.datetime.combine(date, dt.time())
    add_change_batch(spark, sources, changes.limit(0), "start", folder, rules, midnight(days[0]) if days else None)
    for date in days:
        add_change_batch(spark, sources, changes.where(day == F.lit(date)), date.isoformat(), folder, rules, midnight(date + dt.timedelta(days=1)))
    return folder


def restated_history(spark: SparkSession, source_dir: str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """All daily reports after the order changes of every day."""
    return read_history(spark, history_of_changes(spark, source_dir, rules=rules))


def history_as_of(spark: SparkSession, source_dir: str, asked_at: dt.datetime | str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """All daily reports as readers saw them at ``asked_at``, with the time their version was published."""
    folder = history_of_changes(spark, source_dir, rules=rules)
    published = max((row.published for row in versions(spark, folder) if row.published <= parse_wall_time(asked_at)), default=None)
    return read_history(spark, folder, asked_at).select(F.lit(published).cast("timestamp_ntz").alias("version_datetime"), "*")


def corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two versions of the history whose figures differ, old beside new.

    Equal rows cancel one for one. What is left of an item is paired, largest figures
    first; NULL matches NULL. ``change`` is CHANGED, ADDED or REMOVED.
    """
    signed = new.withColumn("copies", F.lit(1)).union(old.select(new.columns).withColumn("copies", F.lit(-1)))
    left = signed.groupBy(*ITEM_KEYS, *FIGURES).agg(F.sum("copies").alias("copies")).where("copies != 0")
    each = left.withColumn("is_new", F.col("copies") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("copies").cast("int"))))
    place = F.row_number().over(Window.partitionBy(*ITEM_KEYS, "is_new").orderBy(*(F.col(name).desc_nulls_last() for name in FIGURES)))
    side = lambda name, is_new: F.max(F.when(F.col("is_new") == is_new, F.col(name)))
    sides = [side(name, is_new).alias(f"{label}_{name}") for name in FIGURES for label, is_new in (("old", False), ("new", True))]
    paired = each.withColumn("place", place).groupBy(*ITEM_KEYS, "place").agg(F.count("*").alias("rows"), F.max("is_new").alias("has_new"), *sides)
    change = F.when(F.col("rows") == 2, "CHANGED").when(F.col("has_new"), "ADDED").otherwise("REMOVED")
    return paired.select(*ITEM_KEYS, change.alias("change"), *(f"{label}_{name}" for name in FIGURES for label in ("old", "new")))


def report_corrections(spark: SparkSession, source_dir: str, last_refresh: dt.datetime | str, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """What the stored history says now beside what it said at ``last_refresh``, where the two differ."""
    return corrections_since(spark, history_of_changes(spark, source_dir, rules=rules), last_refresh)


def corrections_since(spark: SparkSession, folder: str, last_refresh: dt.datetime | str) -> DataFrame:
    """The :func:`corrections` from the version at ``last_refresh`` to the current one.

    Both are read only where versions stored since then may have changed an item.
    """
    log = versions(spark, folder)
    seen = published_by(log, last_refresh)
    since = stored_shares(spark, folder, log[len(seen):])
    before, _ = split_by_match(stored_shares(spark, folder, seen), "item", since)
    return corrections(*(report_rows(summed(shares)) for shares in (before, before.union(since))))
