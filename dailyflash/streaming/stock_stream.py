"""Stock position per SKU kept current while stock quantity rows arrive as a stream.

Quantity rows are streamed and joined to the static stock header; the two
buckets are summed per SKU in a streaming aggregation, so the state store holds
one row per SKU and each quantity row counts exactly once across restarts.
After each micro-batch the full position replaces the position table in one
commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.measures import null_to_zero
from ..operators.stock import stock_buckets, stock_rows
from ..rules import DEFAULT_RULES, ReportRules
from ..session import fresh_folder
from ..sources.schemas import STOCK_DETAIL_SCHEMA
from ..sources.sinks import refresh_table
from ..sources.tables import scan_table
from .sources import stream_table

POSITION_SCHEMA = T.StructType(
    [
        T.StructField("l3_item_code", T.StringType()),
        T.StructField("real_stock_qty", T.LongType()),
        T.StructField("backordered_stock_qty", T.LongType()),
    ]
)


def streaming_position(header: DataFrame, detail_stream: DataFrame, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Per SKU, the running sums of real and backordered stock of the streamed quantity rows."""
    buckets = stock_buckets(stock_rows(header, detail_stream), rules)
    return buckets.groupBy("l3_item_code").agg(
        null_to_zero(F.sum("real_stock_qty")).alias("real_stock_qty"),
        null_to_zero(F.sum("backordered_stock_qty")).alias("backordered_stock_qty"),
    )


def start_stock_stream(spark: SparkSession, header: DataFrame, detail_stream: DataFrame, table: str,
                       checkpoint: str, rules: ReportRules = DEFAULT_RULES,
                       available_now: bool = True) -> StreamingQuery:
    """Start keeping ``table`` equal to the stock position of the streamed quantity rows."""
    def refresh(position: DataFrame, epoch_id: int) -> None:
        refresh_table(spark, position, table, POSITION_SCHEMA)

    writer = (streaming_position(header, detail_stream, rules).writeStream.outputMode("complete")
              .foreachBatch(refresh).option("checkpointLocation", f"{checkpoint}/stock_stream"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stock_position_stream(spark: SparkSession, source_dir: str, table: str = "stock_position_live",
                          checkpoint: str | None = None, rules: ReportRules = DEFAULT_RULES,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Run the stock stream over everything available now and return the position table."""
    checkpoint = checkpoint or fresh_folder(spark, "stock_position_stream")
    header = scan_table(spark, source_dir, "oms_stock_header")
    detail = stream_table(spark, source_dir, "oms_stock_detail", STOCK_DETAIL_SCHEMA, files_per_trigger)
    query = start_stock_stream(spark, header, detail, table, checkpoint, rules)
    query.awaitTermination()
    return spark.table(table)
