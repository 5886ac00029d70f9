"""Results per event day, from rows that arrive late and in any order.

A stream's rows are stored by the UTC day they belong to.  The watermark is the latest
event time seen, less the lateness allowed.  Once it passes the end of a day, that day's
result is computed from its stored rows.  Rows that come later still are not lost: they
open their day again, and it is computed anew.  A reader gets the stored results of
closed days and computes those of open days on the spot, so at any time the answer is the
same as over the whole table.

Nothing is held in memory between batches, and each day is usually computed once.  A
replayed batch replaces its own folders.  Copies of a row share its event time, so they
meet within one day however far apart they arrive.

Layout under ``root``::

    deliveries/batch_id=<n>/event_day=<day>/   rows as they came
    results/batch_id=<n>/event_day=<day>/      days computed in batch n; the latest counts
    log/step=<stored|computed>/batch_id=<n>/   the days that each batch touched
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubflow.functions.time import utc_day
from hubflow.streaming.micro_batches import batch_folder, run_until_caught_up

DAY = "event_day"
LOG_SCHEMA = f"{DAY} date, latest timestamp"


class EventDays:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, compute: Callable[[DataFrame], DataFrame],
                 lateness_s: int, time: str = "ts"):
        """``compute`` turns stored rows, each with its ``event_day``, into results that keep that column."""
        self.spark, self.root, self.schema, self.compute = spark, root.rstrip("/"), schema, compute
        self.lateness, self.time = dt.timedelta(seconds=lateness_s), time

    def follow(self, stream: DataFrame) -> EventDays:
        """Take in everything the stream's source holds now."""
        run_until_caught_up(stream, f"{self.root}/_checkpoint", self.add)
        return self

    def add(self, batch: DataFrame, batch_id: int) -> None:
        path = batch_folder(f"{self.root}/deliveries", batch_id)
        batch.withColumn(DAY, utc_day(self.time)).write.mode("overwrite").partitionBy(DAY).parquet(path)
        stored = self.spark.read.schema(self._with_day(self.schema)).parquet(path)
        self._note("stored", batch_id, stored.groupBy(DAY).agg(F.max(self.time).alias("latest")))
        days = self._days()
        latest = max((row["latest"] for row in days if row["latest"]), default=None)
        closed = [row[DAY] for row in days if row["open"] and row[DAY] and self._end(row[DAY]) + self.lateness <= latest]
        if closed:
            results = self.compute(self._rows(closed))
            results.write.mode("overwrite").partitionBy(DAY).parquet(batch_folder(f"{self.root}/results", batch_id))
            self._note("computed", batch_id, self.spark.createDataFrame([(day, None) for day in closed], LOG_SCHEMA))

    def results(self) -> DataFrame:
        """The result of every day, as over all rows stored so far."""
        days = self._days()
        opened = self.compute(self._rows([row[DAY] for row in days if row["open"]]))
        closed = [(row[DAY], row["computed"]) for row in days if not row["open"]]
        if not closed:
            return opened.drop(DAY)
        # One row per day.
        current = F.broadcast(self.spark.createDataFrame(closed, f"{DAY} date, batch_id long"))
        stored = self.spark.read.schema(self._with_day(opened.drop(DAY).schema)).parquet(f"{self.root}/results")
        return stored.join(current, [DAY, "batch_id"], "left_semi").select(opened.columns).unionByName(opened).drop(DAY)

    def _note(self, step: str, batch_id: int, days: DataFrame) -> None:
        days.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.root}/log/step={step}", batch_id))

    def _days(self) -> list:
        try:
            log = self.spark.read.schema(f"{LOG_SCHEMA}, step string, batch_id long").parquet(f"{self.root}/log")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        last = lambda step: F.max(F.when(F.col("step") == step, F.col("batch_id")))
        days = log.groupBy(DAY).agg(F.max("latest").alias("latest"), last("stored").alias("stored"), last("computed").alias("computed"))
        return days.withColumn("open", F.coalesce(F.col("stored") > F.col("computed"), F.lit(True))).orderBy(DAY).collect()

    def _rows(self, days: list[dt.date | None]) -> DataFrame:
        if not days:
            return self.spark.createDataFrame([], self._with_day(self.schema))
        rows = self.spark.read.schema(self._with_day(self.schema)).parquet(f"{self.root}/deliveries")
        chosen: Column = F.col(DAY).isin([day for day in days if day is not None])
        return rows.where(chosen | F.col(DAY).isNull() if None in days else chosen).select(*self.schema.names, DAY)

    @staticmethod
    def _with_day(schema: StructType) -> StructType:
        return StructType([*schema.fields]).add(DAY, "date").add("batch_id", "long")

    @staticmethod
    def _end(day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
