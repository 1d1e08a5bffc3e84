"""The flash report kept current while the order tables arrive as a stream.

The order tables of all feeds are read as streams and filtered to the window of
the run (a stateless step). A streaming aggregation keeps the window's distinct
order rows with their number of copies in Spark's state store, so every order
row counts exactly once across restarts, and a late row still counts if its
confirmation time is inside the window. After each micro-batch the full
counted set goes through the same report plan as the batch job, against the
static booking, detail and stock tables, and the result replaces the report
table in one commit. The last refresh therefore equals the batch report.

The static tables are opened anew for each micro-batch, so bookings, lines and
stock that arrived since the last one count. Each micro-batch writes its counted
order set under the checkpoint folder before building the report from it, and
removes it once the report table is refreshed.

The run time fixes the window. It is kept in the checkpoint folder with the
stream's state, which holds orders of that window only; a restart with another
run time is refused.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import ntz, parse_wall_time, window_for_run
from ..operators.orders import eligible_orders, window_order_set
from ..plans.report import ReportBuild, stamp
from ..rules import DEFAULT_RULES, ReportRules
from ..session import fresh_folder, remove_own_folder
from ..sources.schemas import ORDER_SCHEMA
from ..sources.sinks import refresh_report, table_details
from ..sources.tables import DEFAULT_FEEDS, Feed, SourceTables, read_sources
from .sources import path_exists, stream_table


def stacked_order_streams(spark: SparkSession, source_dir: str, feeds: tuple[Feed, ...] = DEFAULT_FEEDS,
                          files_per_trigger: int | None = None) -> DataFrame:
    """The order tables of all feeds as one stream, with a ``feed`` column."""
    streams = [stream_table(spark, source_dir, "oms_core_order" + f.suffix, ORDER_SCHEMA, files_per_trigger)
               .select(F.lit(f.name).alias("feed"), *ORDER_SCHEMA.fieldNames())
               for f in feeds]
    return reduce(DataFrame.unionByName, streams)


def pinned_run_time(spark: SparkSession, checkpoint: str, as_of: dt.datetime | str | None) -> dt.datetime:
    """The run time of the stream that ``checkpoint`` belongs to; the first start fixes it."""
    path = f"{checkpoint}/run_time"
    kept = spark.read.text(path).first() if path_exists(spark, path) else None
    if kept is None:
        run_time = parse_wall_time(as_of)
        spark.createDataFrame([(run_time.isoformat(),)], "value string").write.mode("overwrite").text(path)
        return run_time
    run_time = parse_wall_time(kept.value)
    if as_of is not None and parse_wall_time(as_of) != run_time:
        raise ValueError(f"the stream in {checkpoint} reports for {run_time}, not for {as_of}; use another checkpoint folder")
    return run_time


def start_report_stream(spark: SparkSession, read_static: Callable[[], SourceTables], orders: DataFrame, as_of, table: str,
                        checkpoint: str, rules: ReportRules = DEFAULT_RULES,
                        available_now: bool = True) -> StreamingQuery:
    """Start keeping ``table`` equal to the report of ``as_of`` over the streamed ``orders``.

    ``read_static`` opens the static tables, once for each micro-batch; its order
    tables are not read. ``checkpoint`` holds the stream's offsets, state and run
    time; restarting with the same folder resumes where the last run stopped.
    """
    run_time = pinned_run_time(spark, checkpoint, as_of)
    window = window_for_run(run_time, rules)
    versions: list[str] = []

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        # The counted set is written to a new folder and read back: the report
        # then builds on a durable Parquet scan instead of the micro-batch's
        # in-memory plan, which the optimizer cannot safely reference from
        # several branches of one query.
        path = f"{checkpoint}/window_orders/batch-{epoch_id:08d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(path)
        build = ReportBuild(read_static(), [window], rules, order_set=spark.read.parquet(path))
        refresh_report(spark, stamp(build.rows, ntz(run_time)), table)
        remove_own_folder(spark, path)
        # The version just replaced may still be read; the one before it is not needed any more.
        versions.append(table_details(spark, table)["Location"])
        if len(versions) > 2:
            remove_own_folder(spark, versions.pop(0))

    counted = window_order_set(eligible_orders(orders, [window], rules))
    writer = (counted.writeStream.outputMode("complete").foreachBatch(refresh)
              .option("checkpointLocation", f"{checkpoint}/report_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def flash_report_stream(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None,
                        table: str = "flash_report_item_live", checkpoint: str | None = None,
                        rules: ReportRules = DEFAULT_RULES, files_per_trigger: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Run the report stream over everything available now and return the report table.

    With ``available_now`` off it keeps running and takes up new files every minute.
    Without ``checkpoint`` a fresh folder under the session's checkpoint root is used.
    """
    checkpoint = checkpoint or fresh_folder(spark, "flash_report_stream")
    orders = stacked_order_streams(spark, source_dir, files_per_trigger=files_per_trigger)
    query = start_report_stream(spark, lambda: read_sources(spark, source_dir), orders, as_of, table, checkpoint, rules, available_now)
    query.awaitTermination()
    return spark.table(table)
