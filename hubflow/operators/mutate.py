"""Row mutations expressed as DataFrame transforms.

A mutation returns the new state of a table as a DataFrame; publishing it is the
job of :mod:`hubflow.operators.store`.  The SQL rules the jobs rely on:

* a delete keeps rows whose predicate is NULL (``WHERE`` only removes true rows);
* an update's right-hand sides all see the old row;
* "changed" is not null-safe: a NULL on either side is no difference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_true(pred: Column) -> Column:
    """True only where ``pred`` is true (NULL counts as false)."""
    return F.coalesce(pred, F.lit(False))


def delete_where(df: DataFrame, pred: Column | None = None) -> DataFrame:
    """The rows that survive ``DELETE ... WHERE pred`` (all go when there is no predicate)."""
    if pred is None:
        return df.limit(0)
    return df.where(~is_true(pred))


def semi_join_delete(df: DataFrame, keys: DataFrame, on: tuple[str, str], pred: Column | None = None) -> DataFrame:
    """Survivors of deleting rows that meet ``pred`` and whose ``on[0]`` is in ``keys.on[1]``.

    ``keys`` is reduced to its distinct key values first, so a hot key on the
    row side meets a single build row; adaptive execution splits skewed
    partitions of the anti join.
    """
    left, right = on
    k = keys.select(F.col(right).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    if pred is None:
        return df.join(k, df[left] == k["_k"], "left_anti")
    marked = df.withColumn("_p", is_true(pred))
    cond = (marked[left] == k["_k"]) & marked["_p"]
    return marked.join(k, cond, "left_anti").drop("_p")


def first_per_key(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The first row per ``key`` in ``order``; NULL keys are all kept."""
    w = Window.partitionBy(key).orderBy(*order)
    ranked = rows.withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") == 1) | F.col(key).isNull()).drop("_rn")


def insert_ignore(target: DataFrame, rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT (key) DO NOTHING``: the incoming rows that get inserted.

    The first incoming row per key wins; NULL keys never conflict.
    """
    firsts = first_per_key(rows, key, order)
    existing = target.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return firsts.join(existing, firsts[key] == existing["_k"], "left_anti")


def changed(old: Column, new: Column) -> Column:
    """Not null-safe difference: NULL on either side is no change."""
    return is_true(old != new)
