"""Predict which customers buy again, learned from their own order history.

A customer is described by when and how much they bought before a date. The model learns from the same
description four weeks earlier, when it is already known who came back, so it uses no line from
the cut-off on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.reports import shipped

#: Spans of recent days in which a customer's buying days are counted.
RECENT_DAYS = (7, 28, 91, 182)
FEATURES = ["since_last", "since_first", "mean_gap", "days", "lines", "items", "spent", *(f"days_{n}" for n in RECENT_DAYS)]


def buying_days(orders: DataFrame) -> DataFrame:
    """Per customer and day with shipped lines: their number, different items and payments."""
    bought = shipped(orders).where("customer_id is not null and date_time is not null")
    return (bought.groupBy("customer_id", F.to_date("date_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("item_id").alias("items"),
                 F.sum("payment_amount").cast("double").alias("spent")))


def described(days: DataFrame, until: dt.date) -> DataFrame:
    """Every customer who bought before ``until``, with the features of that history."""
    ago = F.datediff(F.lit(until), "day")
    recent = [F.count_if(ago <= n).alias(f"days_{n}") for n in RECENT_DAYS]
    history = (days.where(F.col("day") < F.lit(until)).groupBy("customer_id")
               .agg(F.min(ago).alias("since_last"), F.max(ago).alias("since_first"), F.count(F.lit(1)).alias("days"),
                    F.sum("lines").alias("lines"), F.sum("items").alias("items"),
                    F.greatest(F.coalesce(F.sum("spent"), F.lit(0.0)), F.lit(0.0)).alias("spent"), *recent))
    history = history.withColumn("mean_gap", (F.col("since_first") - F.col("since_last")) / F.col("days"))
    return history.select("customer_id", *[F.log1p(F.col(name)).alias(name) for name in FEATURES])


def with_outcome(customers: DataFrame, days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add ``returned``: whether the customer buys from ``start`` up to, not including, ``end``."""
    back = days.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).select("customer_id").distinct()
    return (customers.join(back.withColumn("_back", F.lit(True)), "customer_id", "left")
            .withColumn("returned", F.coalesce("_back", F.lit(False))).drop("_back"))


def returning_customers(days: DataFrame, cut_off: dt.date, horizon: dt.timedelta = dt.timedelta(days=28)) -> DataFrame:
    """Score every customer known before ``cut_off`` by the chance to buy within ``horizon`` after it.

    ``days`` are :func:`buying_days`, best written to storage, as the fit reads them several times. Returns customer_id,
    returned (what happened, as far as the orders tell) and score. If the period before the cut-off has nobody who
    came back, or nobody who didn't, there is nothing to tell apart and every score is 0.5.
    """
    customers = with_outcome(described(days, cut_off), days, cut_off, cut_off + horizon)
    known = with_outcome(described(days, cut_off - horizon), days, cut_off - horizon, cut_off)
    if known.select("returned").distinct().count() < 2:
        return customers.select("customer_id", "returned", F.lit(0.5).alias("score"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(known.withColumn("label", F.col("returned").cast("double")))
    return model.transform(customers).select("customer_id", "returned", vector_to_array("probability")[1].alias("score"))
