"""Tables the landed-file stream keeps current: staged lines, feed counts, the sales fact."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_columns, date_key
from starmart.operators import facts
from starmart.operators.dimensions import admission_history, in_range
from starmart.operators.joins import join_small
from starmart.plans.marts import pending_slots
from starmart.schemas import FEED_DATE_COLUMN, FEEDS, ORDERS, staged_columns
from starmart.sources.warehouse import Warehouse
from starmart.streaming.ingest import staged_slots


def staged_order_lines(wh: Warehouse) -> DataFrame:
    """Staged order lines with their batch date and shard."""
    cols = [n for n, _ in staged_columns(ORDERS)]
    return wh.staging(ORDERS).select("batch_date", "shard", *cols)


def feed_counts(wh: Warehouse) -> DataFrame:
    """Per feed and batch date: files counted (latest deliveries) and lines staged."""
    return (staged_slots(wh).groupBy("feed", "batch_date")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("lines_staged").alias("lines_staged")))


class SalesFactRefresher:
    """Keeps the calendar and the sales fact current by rebuilding only the dates that changed files touch.

    Which dates every staged slot holds is kept as state between micro-batches, so the calendar's admissions follow from a
    small table instead of all staging. A slot touches the dates of its lines, those of the lines that it held before, and
    the dates whose calendar key comes or goes with them. Only these dates' slices of the fact are read and written anew.
    """

    SLOT = ["feed", "batch_date", "shard"]
    STATE = "slot_dates"

    def __init__(self, wh: Warehouse, start, end):
        self.wh = wh
        self.start = start
        self.end = end

    def _dates_held(self, slots: DataFrame) -> DataFrame:
        """The distinct dates of the lines staged for the given slots; a line without a date gives a null one."""
        held = None
        for feed in FEEDS:
            lines = join_small(self.wh.staging(feed), slots.where(F.col("feed") == feed).select("batch_date", "shard"), ["batch_date", "shard"], "left_semi")
            dates = lines.select(F.lit(feed).alias("feed"), "batch_date", "shard", F.to_date(FEED_DATE_COLUMN[feed]).alias("date_actual")).distinct()
            held = dates if held is None else held.unionByName(dates)
        return held

    def _calendar(self, held: DataFrame) -> DataFrame:
        """The calendar as daily runs admit the dates that slots hold."""
        visible = in_range(held, self.start, self.end).select("date_actual", "day")
        rows, _ = admission_history(visible, date_key(F.col("date_actual")), ["date_actual"])
        return rows.select(*calendar_columns(F.col("date_actual")), F.col("first_loaded").alias("loaded_on"))

    def _touched(self, old: DataFrame, new: DataFrame, calendar: DataFrame) -> list:
        """Dates of the window whose slice of the fact may differ from what it was."""
        slices = old.unionByName(new).where((F.col("feed") == ORDERS) & (F.col("date_actual") >= F.col("batch_date"))).select("date_actual")
        known = [c.where(F.col("loaded_on") <= F.col("date_actual")).select("date_actual") for c in (self.wh.mart("d_calendar"), calendar)]
        keys = known[0].exceptAll(known[1]).union(known[1].exceptAll(known[0]))
        inside = F.col("date_actual").between(F.lit(self.start), F.lit(self.end))
        return sorted(r["date_actual"] for r in slices.union(keys).where(inside).distinct().collect())

    def __call__(self, batch_dates: list) -> None:
        wh = self.wh
        changed = wh.materialize("stream_changed", pending_slots(wh, self.STATE, FEEDS, self.end))
        new = wh.materialize("stream_dates", self._dates_held(changed))
        before = wh.spark.createDataFrame([], new.schema)
        if versions := wh.versions(self.STATE):
            before = wh.spark.read.schema(new.schema).parquet(f"{wh.root}/{versions[-1]['folder']}")
        held = before.join(changed, self.SLOT, "left_anti").unionByName(new)
        calendar = wh.materialize("stream_calendar", self._calendar(held))
        days = self._touched(before.join(changed, self.SLOT, "left_semi"), new, calendar)
        if days:
            on_days = reduce(or_, (facts.line_date() == F.lit(day) for day in days))
            admitted = calendar.select("date_actual", "date_id", F.col("loaded_on").alias("first_loaded"))
            orders = wh.staging(ORDERS, batch_upto=days[-1]).where(on_days)
            wh.replace_sales_days(days, facts.sales_fact_range(orders, admitted, self.start, self.end))
        # After the fact, so that a batch that stopped before is done again in full.
        wh.write_dimension("d_calendar", calendar)
        folder = wh.new_folder(self.STATE)
        held.coalesce(1).write.parquet(folder)
        wh.switch(self.STATE, folder)
        wh.record_consumed(changed.withColumn("table_name", F.lit(self.STATE)))


def sales_fact(wh: Warehouse) -> DataFrame:
    return wh.mart("f_sales").select(*facts.SALES_COLUMNS)
