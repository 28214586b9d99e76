"""Stage feed files as they land, with Structured Streaming.

Landed files are announced in a manifest folder: each new manifest file holds
the catalog rows (as in ``feed_files``) of files that just landed.  A file
stream over that folder, checkpointed, hands every new manifest file to
:class:`LandedFileStager` exactly once across stops and restarts.  The stager
reads each landed file's lines, cleans the file on its own and replaces its
(feed, batch date, shard) slot in staging, unless a higher delivery of the
slot is already staged.  Replacing a slot is idempotent, so a micro-batch
replayed after a failure leaves the same state.

No watermark is used: late files are staged under their own batch date,
however late they land.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.files import header_is_valid
from starmart.plans.loads import replace_slots
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampNTZType()),
])

STREAM_BRANCH = "stream"


def staged_slots(wh: Warehouse) -> DataFrame:
    """The delivery currently staged for every slot the stream has written."""
    ledger = wh.ledger().where(F.col("branch") == STREAM_BRANCH)
    top = ledger.groupBy("feed", "batch_date", "shard").agg(F.max("delivery").alias("delivery"))
    return (ledger.join(top, ["feed", "batch_date", "shard", "delivery"])
            .dropDuplicates(["feed", "batch_date", "shard"]))


class LandedFileStager:
    """``foreachBatch`` handler staging the files a micro-batch announces.

    Set-based per micro-batch: per slot the highest announced delivery wins,
    unless a higher one is already staged; all winners of a feed are cleaned
    and written with one dynamic partition overwrite of their (batch date,
    shard) slots, and a winner without lines (a header-only file) empties its
    slot.  ``on_staged`` is called with the batch dates whose slots changed.
    """

    def __init__(self, tables: FeedTables, wh: Warehouse, feeds,
                 on_staged: Callable[[list], None] | None = None):
        self.tables = tables
        self.wh = wh
        self.feeds = tuple(feeds)
        self.on_staged = on_staged

    def winners(self, batch: DataFrame) -> DataFrame:
        """Announced files that replace what their slot holds."""
        slot = ["feed", "batch_date", "shard"]
        landed = (batch.where(F.col("feed").isin(*self.feeds) & header_is_valid())
                  .select("file_id", *slot, "kind", "delivery",
                          F.array_contains("header", "uniq_id").alias("has_uniq_id"),
                          F.array_contains("header", "status").alias("has_status")))
        top = landed.groupBy(*slot).agg(F.max("delivery").alias("delivery"))
        staged = staged_slots(self.wh).select(*slot, F.col("delivery").alias("_staged"))
        return (landed.join(top, [*slot, "delivery"])
                .join(staged, slot, "left")
                .where(F.col("_staged").isNull() | (F.col("delivery") >= F.col("_staged")))
                .drop("_staged"))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        winners = self.wh.materialize(f"landed-{epoch_id}", self.winners(batch))
        changed = set()
        for feed in self.feeds:
            files = winners.where(F.col("feed") == feed)
            if files.isEmpty():
                continue
            staged = replace_slots(self.tables, self.wh, feed, files)
            read = self.tables.line_counts(feed, files)
            record = (files.join(read, "file_id", "left")
                      .join(staged, ["batch_date", "shard"], "left")
                      .select(F.col("batch_date").alias("business_date"), "feed", "batch_date",
                              "shard", "file_id", "delivery", F.lit(STREAM_BRANCH).alias("branch"),
                              F.coalesce("lines_read", F.lit(0).cast("bigint")).alias("lines_read"),
                              F.coalesce("lines_staged", F.lit(0).cast("bigint"))
                              .alias("lines_staged"),
                              F.lit(f"epoch-{epoch_id}").alias("run_id"),
                              F.lit(time.time_ns()).alias("loaded_seq")))
            self.wh.record_loads(record)
            changed.update(r["batch_date"] for r in files.select("batch_date").distinct().collect())
        if changed and self.on_staged is not None:
            self.on_staged(sorted(changed))


def run_ingest(spark: SparkSession, manifest_dir: str, tables: FeedTables, wh: Warehouse,
               checkpoint: str, feeds, on_staged=None, files_per_batch: int = 1000) -> StreamingQuery:
    """Stage every file announced in ``manifest_dir`` since the last run, then stop.

    Progress lives in ``checkpoint``: a restart neither skips nor repeats a
    manifest file.  ``files_per_batch`` bounds the manifest files per micro-batch;
    files of one micro-batch are staged together.
    """
    stream = (spark.readStream.schema(MANIFEST_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(manifest_dir))
    query = (stream.writeStream
             .foreachBatch(LandedFileStager(tables, wh, feeds, on_staged))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
