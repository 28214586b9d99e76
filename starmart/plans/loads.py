"""Daily staging loads: bootstrap from snapshots, increments, replays and re-deliveries.

A business date's load reads that date's files of all three feeds (the latest
delivery of every shard), cleans each file on its own and replaces the date's
staging partition, so a replay never stages a line twice.  The bootstrap
loads the snapshot files when staging holds nothing before the date; it is
tested per date, so a bootstrap that stopped halfway is finished by rerunning
its date.  A load first records that it has started and then, in the load
ledger, every feed slot once it is written, so a stop at any point shows.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import clean_lines, repeated_keys
from starmart.operators.files import header_is_valid
from starmart.operators.joins import join_small
from starmart.schemas import FEEDS
from starmart.sources.feed_tables import FeedTables
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
INCREMENT = "increment"
REDELIVERY = "redelivery"

#: Repeated keys up to which they are broadcast; each is one hash of eight bytes.
MOST_REPEATED = 5_000_000


def loadable_files(tables: FeedTables) -> DataFrame:
    """The catalog without files whose header lacks a required column."""
    return tables.files().where(header_is_valid())


def slot_files(tables: FeedTables, kind: str, ds) -> DataFrame:
    """The files that a load of this kind stages: all snapshots, or the increments of ``ds``."""
    files = loadable_files(tables).where((F.col("kind") == kind) & F.col("is_latest"))
    return files.where(F.col("batch_date") == F.lit(str(ds)).cast("date")) if kind == INCREMENT else files


def slot_report(feed: str, files: DataFrame, file_count: int, read: DataFrame, staged: DataFrame,
                branch: str, run_id: str, ds) -> DataFrame:
    """Per file slot: lines read from the file (``read``) and lines now staged for it.

    Without ``ds`` each slot counts for its own batch date.
    """
    day = F.col("batch_date") if ds is None else F.lit(str(ds)).cast("date")
    kept = staged.groupBy("batch_date", "shard").agg(F.count(F.lit(1)).alias("lines_staged"))
    slots = files.select(F.lit(feed).alias("feed"), "batch_date", "shard", "file_id", "delivery")
    out = (join_small(slots, read, "file_id", "left", bound_rows=file_count)
           .join(kept, ["batch_date", "shard"], "left"))
    return out.select(day.alias("business_date"), "feed", "batch_date", F.col("shard").cast("int"), "file_id",
                      F.col("delivery").cast("int"), F.lit(branch).alias("branch"),
                      F.coalesce("lines_read", F.lit(0).cast("bigint")).alias("lines_read"),
                      F.coalesce("lines_staged", F.lit(0).cast("bigint")).alias("lines_staged"),
                      F.lit(run_id).alias("run_id"), F.lit(time.time_ns()).alias("loaded_seq"))


def load_feed(tables: FeedTables, wh: Warehouse, feed: str, kind: str, ds,
              run_id: str | None = None, catalog: DataFrame | None = None) -> DataFrame:
    """Stage one feed's snapshot files, or its increment files, for business date ``ds``.

    Each batch date present is replaced in staging as a whole; a missing
    increment file is an error, and a header-only file empties its date.
    ``catalog`` may give the :func:`slot_files` of all feeds.
    Returns the ledger rows of the load (one per file slot); the caller records them.
    """
    run_id = run_id or uuid.uuid4().hex
    files = (slot_files(tables, kind, ds) if catalog is None else catalog).where(F.col("feed") == feed)
    found = files.agg(F.collect_set("batch_date").alias("dates"), F.count(F.lit(1)).alias("files"),
                      F.min("file_id").alias("first"), F.max("file_id").alias("last")).first()
    dates, ids = sorted(found["dates"]), (found["first"], found["last"])
    if kind == INCREMENT and not dates:
        raise FileNotFoundError(f"no loadable {feed} increment file for {ds}")
    lines = tables.file_lines(feed, files=files, files_bound=found["files"], file_range=ids)
    repeated = None
    if kind == SNAPSHOT and "uniq_id" in lines.columns:
        # Snapshots hold all history, most of it lines without a double, which then move only once. A day's lines are few.
        repeated = wh.materialize(f"repeated-{feed}-{run_id}", repeated_keys(lines))
        repeated = repeated if repeated.count() <= MOST_REPEATED else None
    cleaned = clean_lines(lines, feed, repeated)
    for d in dates:
        day = cleaned if len(dates) == 1 else cleaned.where(F.col("batch_date") == F.lit(d))
        wh.replace_staging_day(feed, d, day)
    staged = wh.staging(feed).where(F.col("batch_date").isin(dates))
    return slot_report(feed, files, found["files"], tables.line_counts(feed, files, ids), staged, kind, run_id, ds)


def load_feeds(tables: FeedTables, wh: Warehouse, kind: str, ds, feeds=FEEDS) -> str:
    """Stage the feeds' files of one kind for ``ds``; returns the id of the run.

    The run announces all feeds before it writes any, and records the slots in the load ledger
    once they are staged. The feeds have tables of their own, so they are staged at the same time.
    """
    run_id = uuid.uuid4().hex
    wh.record_start(ds, FEEDS, run_id)
    catalog = wh.materialize(f"files-{run_id}", slot_files(tables, kind, ds).coalesce(1))
    with ThreadPoolExecutor(len(feeds)) as pool:
        rows = list(pool.map(lambda feed: load_feed(tables, wh, feed, kind, ds, run_id, catalog), feeds))
    wh.record_loads(reduce(DataFrame.unionByName, rows))
    return run_id


def load_day(tables: FeedTables, wh: Warehouse, ds, feeds=FEEDS) -> str:
    """Run the daily load for ``ds``: bootstrap when staging holds nothing before ``ds``.

    ``feeds`` limits the load to some feeds (a load that stops partway is one
    that wrote only its first feeds).  Returns the branch taken.
    """
    branch = SNAPSHOT if wh.staging_is_empty(before=ds) else INCREMENT
    load_feeds(tables, wh, branch, ds, feeds)
    return branch


def partly_loaded_dates(wh: Warehouse) -> list:
    """Business dates whose last load started but did not record every feed.

    A load that stopped between writing staging and recording it counts too.
    """
    last = wh.starts().groupBy("business_date", "feed").agg(F.max_by("run_id", "started_seq").alias("run_id"))
    recorded = wh.ledger().select("business_date", "feed", "run_id")
    open_loads = last.join(recorded, ["business_date", "feed", "run_id"], "left_anti")
    return [r["business_date"] for r in open_loads.select("business_date").distinct().orderBy("business_date").collect()]


def staged_counts(wh: Warehouse) -> DataFrame:
    """Lines staged per feed and batch date, 0 for a loaded date with no lines."""
    loaded = wh.ledger().select("feed", "batch_date").distinct()
    counts = None
    for feed in FEEDS:
        c = (wh.staging(feed).groupBy("batch_date").agg(F.count(F.lit(1)).alias("lines_staged"))
             .select(F.lit(feed).alias("feed"), "batch_date", "lines_staged"))
        counts = c if counts is None else counts.unionByName(c)
    return (loaded.join(counts, ["feed", "batch_date"], "left")
            .select("feed", "batch_date",
                    F.coalesce("lines_staged", F.lit(0).cast("bigint")).alias("lines_staged")))


def stage_history(tables: FeedTables, wh: Warehouse, batch_upto=None,
                  files: DataFrame | None = None, feeds=FEEDS) -> None:
    """Write staging as the daily loads up to ``batch_upto`` leave it, one write per feed.

    ``files`` may give a catalog whose ``is_latest`` marks the delivery to stage
    for every slot; by default it is the highest loadable delivery.  ``feeds``
    limits the feeds written.
    """
    catalog = files if files is not None else loadable_files(tables)
    for feed in feeds:
        lines = tables.file_lines(feed, files=catalog, batch_upto=batch_upto)
        wh.write_staging(feed, clean_lines(lines, feed))


def replace_slots(tables: FeedTables, wh: Warehouse, feed: str, files: DataFrame) -> DataFrame:
    """Stage the given files in place of whatever their (batch date, shard) slots hold.

    ``files`` is a catalog with one file per slot.  All slots are replaced by one
    dynamic partition overwrite; a file without lines (header only) empties its
    slot.  Returns per slot the lines staged now.
    """
    slot = ["batch_date", "shard"]
    chosen = files.withColumn("is_latest", F.lit(True))
    lines = clean_lines(tables.file_lines(feed, files=chosen, files_bound=files.count()), feed)
    wh.replace_staging_slots(feed, lines)
    slots = files.select(*slot).distinct()
    staged = (wh.staging(feed).join(slots, slot, "left_semi")
              .groupBy(*slot).agg(F.count(F.lit(1)).alias("lines_staged")))
    for r in slots.join(staged, slot, "left_anti").collect():
        wh.replace_staging_slot(feed, r["batch_date"], r["shard"], lines.where(F.lit(False)))
    return (slots.join(staged, slot, "left")
            .select(*slot, F.coalesce("lines_staged", F.lit(0).cast("bigint")).alias("lines_staged")))
