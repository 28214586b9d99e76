"""Staging and mart tables stored as Parquet under one warehouse folder.

Layout::

    staging/<feed>/batch_date=<d>/shard=<s>/   cleaned lines of one file slot
    staging/_started/                          one row per feed a load set out to write
    staging/_ledger/                           one row per feed slot a load wrote
    mart/d_calendar, d_item, d_customer, d_city  insert-only, with ``loaded_on``
    mart/f_sales/business_date=<d>/            the daily sales fact by run date
    versions/<table>-<id>/                     tables that were replaced as a whole
    versions/_current/                         one row per replacement: the folder that counts from then on

Writes replace whole partitions by path (a static overwrite), so replaying a
day or a re-delivered slot replaces what an earlier run wrote, and an empty
batch empties its partition.  A table not yet written reads as empty.

A whole table is replaced in one step: its rows go to a new folder, and only once they are
complete does a single small file name that folder as the table's.  Readers see the old
rows until then, also after a write that stopped halfway.  A :class:`Warehouse` looks up the current
folders once and keeps to them, so that it reads one state throughout; open a new one for each run.

A dimension too large to broadcast is kept in buckets of its key. Looking for new keys then
moves only the day's candidates; each bucket is read where it is needed. A dimension that outgrows its buckets is
dealt into at least twice as many, so that over time each row is rewritten a few times at most.

Staging writes are rebalanced by (batch date, shard) slot, so a slot is
usually one file while adaptive execution still splits a slot that holds a
large share of the rows, and files are sorted by event time inside, so a filter
on the event date (the daily sales fact) skips row groups by their min/max
statistics instead of reading all history.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.joins import BROADCAST_ROW_LIMIT
from starmart.schemas import FEEDS, MART_SCHEMAS, RESEARCH, staging_schema

LEDGER_SCHEMA = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("delivery", T.IntegerType()),
    T.StructField("branch", T.StringType()),
    T.StructField("lines_read", T.LongType()),
    T.StructField("lines_staged", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("loaded_seq", T.LongType()),
])

STARTED_SCHEMA = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("feed", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("started_seq", T.LongType()),
])

# Slot versions (a load run's write of a slot) each dimension refresh has read.
CONSUMED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
])

CURRENT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("continues", T.BooleanType()),
    T.StructField("upto", T.DateType()),
    T.StructField("switched_seq", T.LongType()),
    T.StructField("bucket_key", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
])


def _event_order(feed: str) -> str:
    """The column staging files are sorted by, so row-group statistics prune date filters."""
    return "date_id" if feed == RESEARCH else "date_time"


def _day(d) -> str:
    return d.isoformat() if isinstance(d, (dt.date, dt.datetime)) else str(d)


class Warehouse:
    """Staging and mart tables of one warehouse folder.

    ``bucket_rows`` is how many rows of a dimension one bucket may hold, and a dimension without buckets.
    """

    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BROADCAST_ROW_LIMIT):
        self.spark = spark
        self.bucket_rows = bucket_rows
        self.root = root.rstrip("/")

        self._switches: dict[str, list[Row]] | None = None

    # -- paths -------------------------------------------------------------
    def versions(self, table: str) -> list[Row]:
        """The folders that make up the table's current state, oldest first; none if it was never replaced."""
        if self._switches is None:
            self._switches = defaultdict(list)
            for row in sorted(self._read(f"{self.root}/versions/_current", CURRENT_SCHEMA).collect(), key=lambda r: r["switched_seq"]):
                self._add_version(row)
        return self._switches[table]

    def _add_version(self, row: Row) -> None:
        known = self._switches[row["table_name"]] if row["continues"] else []
        self._switches[row["table_name"]] = [*known, row]

    def new_folder(self, table: str) -> str:
        return f"{self.root}/versions/{table}-{uuid.uuid4().hex[:12]}"

    def switch(self, table: str, folder: str, continues: bool = False, upto=None,
               bucket_key: str | None = None, buckets: int | None = None) -> None:
        """Let a completely written folder count as the table from now on.

        One file is written, which appears as a whole or not at all. ``continues`` says that earlier folders still
        hold part of the table's state, and ``upto`` up to which batch date it covers staging. ``bucket_key`` and
        ``buckets`` say how the folder's files are dealt, if they are.
        """
        self.versions(table)
        row = Row(table_name=table, folder=folder.removeprefix(f"{self.root}/"), continues=continues, upto=upto,
                  switched_seq=time.time_ns(), bucket_key=bucket_key, buckets=buckets)
        values = [F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in CURRENT_SCHEMA.fields]
        self.spark.range(1).select(*values).coalesce(1).write.mode("append").parquet(f"{self.root}/versions/_current")
        self._add_version(row)

    def _current(self, table: str, first: str) -> str:
        versions = self.versions(table)
        return f"{self.root}/{versions[-1]['folder'] if versions else first}"

    def staging_path(self, feed: str) -> str:
        return self._current(feed, f"staging/{feed}")

    def mart_path(self, table: str) -> str:
        return self._current(table, f"mart/{table}")

    def ledger_path(self) -> str:
        return f"{self.root}/staging/_ledger"

    # -- reads -------------------------------------------------------------
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
                raise
            return self.spark.createDataFrame([], schema)

    def staging(self, feed: str, batch_upto=None) -> DataFrame:
        """Staged lines of a feed with ``batch_date`` and ``shard``."""
        df = self._read(self.staging_path(feed), staging_schema(feed))
        if batch_upto is not None:
            df = df.where(F.col("batch_date") <= F.lit(_day(batch_upto)).cast("date"))
        return df

    def mart(self, table: str) -> DataFrame:
        fields = list(MART_SCHEMAS[table].fields)
        if table == "f_sales":
            fields.append(T.StructField("business_date", T.DateType()))
        elif table != "f_customer_retention":
            fields.append(T.StructField("loaded_on", T.DateType()))
        schema = T.StructType(fields)
        if bucketed := self._bucketed(table):
            self.spark.catalog.refreshTable(bucketed)
            return self.spark.table(bucketed)
        return self._read(self.mart_path(table), schema)

    def _bucketed(self, table: str) -> str | None:
        """The catalog's name of a dimension that is kept in buckets."""
        current = self.versions(table)[-1:]
        if not current or not current[0]["buckets"]:
            return None
        return self._register_bucketed(table, f"{self.root}/{current[0]['folder']}", current[0]["bucket_key"], current[0]["buckets"])

    def _register_bucketed(self, table: str, folder: str, key: str, buckets: int) -> str:
        """Tell the session's catalog how a folder's files are dealt, which Parquet files don't say themselves."""
        name = "starmart_" + folder.rsplit("/", 1)[-1].replace("-", "_")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MART_SCHEMAS[table].fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, loaded_on date) USING parquet "
                       f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{folder}'")
        return name

    def ledger(self) -> DataFrame:
        return self._read(self.ledger_path(), LEDGER_SCHEMA)

    def starts(self) -> DataFrame:
        return self._read(f"{self.root}/staging/_started", STARTED_SCHEMA)

    def consumed(self) -> DataFrame:
        return self._read(f"{self.root}/mart/_consumed", CONSUMED_SCHEMA)

    def record_consumed(self, rows: DataFrame) -> None:
        (rows.select(*CONSUMED_SCHEMA.fieldNames()).write.mode("append")
         .parquet(f"{self.root}/mart/_consumed"))

    def staging_is_empty(self, before=None) -> bool:
        """True when no staging table holds a row (of a batch before ``before``).

        One job over the three tables' batch dates; it stops at the first row.
        """
        dates = None
        for feed in FEEDS:
            df = self.staging(feed).select("batch_date")
            dates = df if dates is None else dates.unionByName(df)
        if before is not None:
            dates = dates.where(F.col("batch_date") < F.lit(_day(before)).cast("date"))
        return dates.isEmpty()

    # -- writes ------------------------------------------------------------
    def write_staging(self, feed: str, lines: DataFrame) -> None:
        """Replace a whole staging table with ``lines`` (partitioned by batch date and shard)."""
        cols = staging_schema(feed).fieldNames()
        folder = self.new_folder(feed)
        (lines.select(*cols).hint("rebalance", "batch_date", "shard")
         .sortWithinPartitions("batch_date", "shard", _event_order(feed))
         .write.partitionBy("batch_date", "shard").parquet(folder))
        self.switch(feed, folder)

    def replace_staging_day(self, feed: str, ds, lines: DataFrame) -> None:
        """Replace one batch date of a staging table; an empty ``lines`` empties it."""
        cols = [c for c in staging_schema(feed).fieldNames() if c != "batch_date"]
        path = f"{self.staging_path(feed)}/batch_date={_day(ds)}"
        (lines.select(*cols).hint("rebalance", "shard").sortWithinPartitions("shard", _event_order(feed))
         .write.mode("overwrite").partitionBy("shard").parquet(path))

    def replace_staging_slots(self, feed: str, lines: DataFrame) -> None:
        """Replace every (batch date, shard) slot present in ``lines``, leaving others.

        A dynamic partition overwrite: slots without rows in ``lines`` are not
        touched, so callers empty header-only slots with :meth:`replace_staging_slot`.
        """
        cols = staging_schema(feed).fieldNames()
        (lines.select(*cols).hint("rebalance", "batch_date", "shard")
         .sortWithinPartitions("batch_date", "shard", _event_order(feed)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_date", "shard").parquet(self.staging_path(feed)))

    def replace_staging_slot(self, feed: str, ds, shard: int, lines: DataFrame) -> None:
        """Replace one (batch date, shard) slot of a staging table."""
        cols = [c for c in staging_schema(feed).fieldNames() if c not in ("batch_date", "shard")]
        path = f"{self.staging_path(feed)}/batch_date={_day(ds)}/shard={shard}"
        (lines.select(*cols).sortWithinPartitions(_event_order(feed))
         .write.mode("overwrite").parquet(path))

    def record_loads(self, rows: DataFrame) -> None:
        rows.select(*LEDGER_SCHEMA.fieldNames()).write.mode("append").parquet(self.ledger_path())

    def record_start(self, business_date, feeds, run_id: str) -> None:
        """Record that a load sets out to stage the feeds, before it writes any."""
        day = F.lit(_day(business_date)).cast("date").alias("business_date")
        feed = F.explode(F.array(*map(F.lit, feeds))).alias("feed")
        rows = self.spark.range(1).select(day, feed, F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("started_seq"))
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/staging/_started")

    def append_dimension(self, table: str, rows: DataFrame, ds) -> None:
        cols = MART_SCHEMAS[table].fieldNames()
        rows = rows.select(*cols, F.lit(_day(ds)).cast("date").alias("loaded_on"))
        if bucketed := self._bucketed(table):
            current = self.versions(table)[-1]
            rows.repartition(current["buckets"], current["bucket_key"]).write.insertInto(bucketed)
        else:
            rows.write.mode("append").parquet(self.mart_path(table))

    def deal_dimension(self, table: str, key: str, n_rows: int) -> None:
        """Deal a dimension of ``n_rows`` rows into more buckets if it has outgrown those it has."""
        current = self.versions(table)[-1:]
        buckets = (current[0]["buckets"] if current else None) or 1
        if n_rows <= buckets * self.bucket_rows:
            return
        while n_rows > buckets * self.bucket_rows:
            buckets *= 2
        # Room to grow: the next deal is due at twice the rows.
        buckets *= 2
        folder = self.new_folder(table)
        name = self._register_bucketed(table, folder, key, buckets)
        self.mart(table).repartition(buckets, key).write.insertInto(name)
        self.switch(table, folder, bucket_key=key, buckets=buckets)

    def write_dimension(self, table: str, rows: DataFrame) -> None:
        """Replace a dimension with ``rows``, which carry their ``loaded_on`` date."""
        cols = MART_SCHEMAS[table].fieldNames() + ["loaded_on"]
        self._replace(table, rows.select(*cols))

    def write_sales(self, rows: DataFrame) -> None:
        """Replace the whole sales fact; rows carry their ``business_date``."""
        cols = MART_SCHEMAS["f_sales"].fieldNames() + ["business_date"]
        self._replace("f_sales", rows.select(*cols), "business_date")

    def _replace(self, table: str, rows: DataFrame, *partitions: str) -> None:
        folder = self.new_folder(table)
        rows.write.partitionBy(*partitions).parquet(folder)
        self.switch(table, folder)

    def replace_sales_day(self, ds, rows: DataFrame) -> None:
        """Replace the sales fact rows a run for ``ds`` wrote."""
        path = f"{self.mart_path('f_sales')}/business_date={_day(ds)}"
        rows.select(*MART_SCHEMAS["f_sales"].fieldNames()).write.mode("overwrite").parquet(path)

    def replace_sales_days(self, days: list, rows: DataFrame) -> None:
        """Replace the fact's slices of the given dates in one write; a date without rows is emptied."""
        cols = MART_SCHEMAS["f_sales"].fieldNames() + ["business_date"]
        (rows.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("business_date").parquet(self.mart_path("f_sales")))
        held = self.mart("f_sales").where(F.col("business_date").isin(days)).select("business_date").distinct()
        for r in held.join(rows.select("business_date").distinct(), "business_date", "left_anti").collect():
            self.replace_sales_day(r["business_date"], rows.where(F.lit(False)))

    def overwrite_retention(self, rows: DataFrame) -> None:
        self._replace("f_customer_retention", rows.select(*MART_SCHEMAS["f_customer_retention"].fieldNames()))

    def register_views(self, prefix: str = "") -> list[str]:
        """Register staging and mart tables as temporary views for ``spark.sql``.

        Staging tables are named ``staging_<feed>``, mart tables by their own
        names (``d_item``, ``f_sales``, ...).  Returns the registered names.
        """
        names = []
        for feed in FEEDS:
            name = f"{prefix}staging_{feed}"
            self.staging(feed).createOrReplaceTempView(name)
            names.append(name)
        for table in MART_SCHEMAS:
            name = f"{prefix}{table}"
            self.mart(table).createOrReplaceTempView(name)
            names.append(name)
        return names

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result once and read it back, cutting its lineage."""
        path = f"{self.root}/work/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
