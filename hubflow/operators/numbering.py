"""Gap-free global numbering and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` runs as one task.  Instead the rows are
range-partitioned on the whole ordering key, so that even a key value that holds a third
of all rows spreads over several partitions.  Each partition counts up from zero while it
is written, and the totals of the partitions, one row each, are added when the rows are
read back.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hubflow.session import work_dir


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each row's partition and the total of ``_amount`` before it in the partition."""
    part, total = TaskContext.get().partitionId(), 0
    for batch in batches:
        sums = total + np.cumsum(batch.column("_amount").to_numpy())
        before = np.concatenate([[total], sums])[:-1]
        total = int(sums[-1]) if len(sums) else total
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(before), part, np.int32)), pa.array(before, pa.int64())],
            names=[*batch.schema.names, "_part", "_before"])


def global_position(df: DataFrame, order: Sequence[str], name: str = "position", weight: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    With ``weight`` the result is instead the sum of ``weight`` over all rows
    before this one (an exclusive prefix sum).  ``order`` must be column names
    whose values together are unique, so that results are deterministic.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "numbered-rows")
    amount = F.lit(1) if weight is None else F.coalesce(F.col(weight), F.lit(0))
    ordered = df.withColumn("_amount", amount.cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
    counted = StructType([*ordered.schema.fields]).add("_part", "integer").add("_before", "long")
    ordered.mapInArrow(_count_up, counted).write.parquet(path)
    rows = spark.read.parquet(path)
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_part").agg(F.sum("_amount").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return rows.join(F.broadcast(offsets), "_part").select(*df.columns, (F.col("_offset") + F.col("_before")).alias(name))


def assign_ids(rows: DataFrame, order: Sequence[str], start_after: Column | int | None,
               id_col: str = "id") -> DataFrame:
    """Number ``rows`` in ``order`` from ``start_after + 1`` (from 1 when it is None)."""
    base = F.coalesce(F.lit(start_after) if not isinstance(start_after, Column) else start_after, F.lit(0))
    positioned = global_position(rows, order, name="_pos")
    return positioned.withColumn(id_col, (base + F.col("_pos") + 1).cast("long")).drop("_pos")


def page_rows(df: DataFrame, order: Sequence[str], size: int = 100) -> DataFrame:
    """Split an ordered table into pages of ``size`` rows: ``page`` and ``position_in_page``."""
    positioned = global_position(df, order, name="_pos")
    return (positioned.withColumn("page", F.floor(F.col("_pos") / size).cast("long"))
            .withColumn("position_in_page", (F.col("_pos") % size).cast("int"))
            .drop("_pos"))
