"""Joins of facts to lookup tables, and how large tables are spread over tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Rows of one task above which a table gets more partitions than are set.  Readings
#: take up to half a gigabyte then, with all that is worked out from them.
TASK_ROWS = 1_000_000


def left_lookup(facts: DataFrame, lookup: DataFrame, on: Sequence[str] | str, bounded: bool = False) -> DataFrame:
    """Left join ``facts`` to a lookup table.

    ``bounded=True`` states that the lookup's size is fixed by construction (a
    calendar of known length), so it is broadcast.  Otherwise Spark chooses the
    join from the sizes it measures while running.
    """
    return facts.join(F.broadcast(lookup) if bounded else lookup, on=on, how="left")


def spread(rows: DataFrame, *by: Column | str, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt over all shuffle partitions, by columns or evenly.

    Spark joins partitions that are small once compressed.  Repetitive readings are,
    and yet take much memory, so here the number of partitions stays as it is set.
    ``counted`` is a table that is quick to count and has at least as many rows.  With it
    there are more partitions if tasks would get more than ``TASK_ROWS`` rows on average.
    """
    return rows.repartition(_partitions(rows.sparkSession, counted), *by)


def _partitions(spark: SparkSession, counted: DataFrame | None) -> int:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partitions if counted is None else max(partitions, -(-counted.count() // TASK_ROWS))


def without_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``key`` is not among ``others``; both are tables that are quick to count.

    Both sides are cut into as many partitions as their rows need together, so that the
    memory of a task does not grow with the tables.
    """
    keys = others.select(*key)
    partitions = _partitions(rows.sparkSession, rows.select(*key).unionAll(keys))
    left, right = (side.repartition(partitions, *key) for side in (rows, keys))
    return left.join(shuffled(right), list(key), "left_anti")


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that is spread over tasks, whatever size Spark expects.

    Spark expects the size of the compressed files that rows come from.  Repetitive
    readings can take a hundred times as much in memory, where a broadcast would
    hold them whole, in the driver and in every executor.
    """
    return rows.hint("merge")
