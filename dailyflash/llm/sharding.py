"""Deal documents into shards of a limited size by extendible hashing.

Every row has a 62-bit address: 31 bits from its key, then 31 bits from its place
in the input. A bucket is a prefix of addresses. All buckets start with the same
few bits; a bucket over the byte limit is split on its next bit until every part
fits, while the others stay as they are. Rows that share one key share the first
31 bits, so only a key that outgrows a shard is spread by place.

The directory holds one row per bucket, never one per document.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import stored

ADDRESS_BITS = 62
# Buckets are counted this many bits at a time.
STEP = 6
SHARD_BYTES = 16 << 20


def _prefix(depth: F.Column | int) -> F.Column:
    """The first ``depth`` bits of the address, as a number."""
    return F.call_function("shiftright", F.col("address"), F.lit(ADDRESS_BITS) - depth)


def addressed(docs: DataFrame, key: str, payload: str) -> DataFrame:
    """Key, payload bytes and hash address of every row."""
    low = F.lit((1 << 31) - 1)
    place = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(low)
    return docs.select(
        F.col(key), F.coalesce(F.octet_length(F.col(payload).cast("string")), F.lit(0)).cast("long").alias("bytes"),
        (F.xxhash64(F.col(key)).bitwiseAND(low) * (1 << 31) + place).alias("address"),
    )


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The buckets (depth, prefix, bytes, documents) that all rows of ``address`` and ``bytes`` fall in.

    No bucket is over ``limit`` bytes unless it is a single row, or no address bit is left.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # Buckets of the first count are a good deal smaller than a shard, so that most are joined up again, not split.
    depth = min(ADDRESS_BITS, max(1, ceil(log2(max(1, total / limit)))) + STEP)
    top, finished, open_rows = 0, None, rows
    while True:
        fine = stored(open_rows.groupBy(_prefix(depth).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("documents")), "shard-counts")
        # Each counted prefix belongs to the shortest of its own prefixes that fits the limit.
        levels = fine.select("*", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth"))
        shorter = F.call_function("shiftright", F.col("prefix"), (F.lit(depth) - F.col("depth")))
        sums = levels.groupBy("depth", shorter.alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.sum("documents").alias("documents"))
        fits = (F.col("bytes") <= limit) | (F.col("documents") == 1) | (F.col("depth") == ADDRESS_BITS)
        sums = stored(sums.withColumn("fits", fits), "shard-sums")
        parents = sums.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("fits").alias("covered"))
        shards = (
            sums.withColumn("parent", F.call_function("shiftright", F.col("prefix"), F.lit(1)))
            .join(parents, ["depth", "parent"], "left")
            .where(F.col("fits") & ~F.coalesce("covered", F.lit(False)))
            .select("depth", "prefix", "bytes", "documents")
        )
        finished = shards if finished is None else finished.union(shards)
        over = sums.where((F.col("depth") == depth) & ~F.col("fits")).select("prefix")
        if depth == ADDRESS_BITS or over.isEmpty():
            return stored(finished, "shard-directory")
        open_rows = open_rows.join(over.withColumnRenamed("prefix", "over"), _prefix(depth) == F.col("over"), "left_semi")
        top, depth = depth + 1, min(ADDRESS_BITS, depth + STEP)


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id", payload: str = "text") -> DataFrame:
    """The shard of every row of ``docs``: its address bits, and the bytes and documents it holds.

    Other columns are ignored. A null payload has no bytes; rows without a key
    share one address prefix. Repeated rows are dealt out like all others. A row
    larger than ``limit`` has a shard of its own. Without rows the result is empty.
    """
    rows = stored(addressed(docs, key, payload), "shard-addresses")
    shards = directory(rows, limit).withColumnsRenamed({"bytes": "shard_bytes", "documents": "shard_documents"})
    depths = [r.depth for r in shards.select("depth").distinct().orderBy("depth").collect()]
    # The depths in use are few. A row fits exactly one bucket, at one of them.
    candidates = F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths])
    return (
        rows.select(F.col(key), "bytes", F.explode(candidates).alias("at"))
        .select(key, "bytes", "at.*")
        .join(shards, ["depth", "prefix"])
        .select(
            key, "bytes", "depth", "prefix",
            F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0")).alias("shard"),
            "shard_bytes", "shard_documents",
        )
    ) if depths else rows.select(key, "bytes").selectExpr("*", "0 depth", "0L prefix", "'' shard", "0L shard_bytes", "0L shard_documents")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table dealt into shards of at most 16 MiB of text."""
    return shard_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
