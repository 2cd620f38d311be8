"""Keep one version of every reading.

Bronze keeps every fetch of a reading; silver keeps one.  Forecast and air
quality keep the newest fetch, the archive keeps the earliest.  The choice is
expressed as a grouped ``max`` over a struct whose first field orders the
versions and whose remaining fields break ties, so the survivor never depends
on row order or partitioning.  Grouping (instead of a ranking window) yields
the per-key version count in the same pass.

Rows are shuffled before they are sorted, so that the memory of a task follows
the size of a shuffle partition.  A file of repetitive readings can hold many
more rows than a task should sort.  A large table that is given to be counted is
cut into as many partitions as its rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.feeds import EARLIEST, NEWEST
from stratus.operators.joins import spread

_WINNER = "__winner"
NEAR = "__near"


def bring_together(df: DataFrame, near: Sequence[Column | str], counted: DataFrame | None = None) -> DataFrame:
    """Shuffle ``df`` so that rows equal in ``near`` are in one task, with their hash as ``__near``.

    Grouping by ``__near`` and by columns that fix ``near`` then needs no other shuffle.
    Rows that were also written one after the other take much less space on the way.
    ``counted`` is as for ``spread``.
    """
    return spread(df.withColumn(NEAR, F.xxhash64(*near)), NEAR, counted=counted)


def version_order(instant: Column, keep: str) -> Column:
    """A long that is greatest for the version to keep."""
    micros = F.unix_micros(instant)
    if keep == NEWEST:
        return micros
    if keep == EARLIEST:
        return -micros
    raise ValueError(f"keep must be {NEWEST!r} or {EARLIEST!r}, not {keep!r}")


def keep_one_version(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    tie_break: Sequence[str] = (),
    carry: Sequence[str] | None = None,
    versions: str | None = None,
    near: Sequence[Column | str] | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``.

    Rows tied on ``order`` are resolved by the greatest ``tie_break`` values,
    compared in the given order with NULL lowest.  ``carry`` lists the
    columns kept from the winning row (default: every non-key column).  When
    ``versions`` names a column, it receives the number of rows of the key.
    ``near`` lists expressions of the keys for ``bring_together`` (default: the keys),
    and ``counted`` a table to count for it.
    """
    keys = list(keys)
    carry = [c for c in (carry if carry is not None else df.columns) if c not in keys]
    # A column that breaks ties and is carried too is held once.
    ranked = F.struct(order.alias("__order"), *dict.fromkeys([*tie_break, *carry]))
    aggs = [F.max(ranked).alias(_WINNER)]
    if versions:
        aggs.append(F.count(F.lit(1)).alias(versions))
    out = bring_together(df, near or keys, counted).groupBy(NEAR, *keys).agg(*aggs)
    return out.select(
        *keys,
        *[F.col(f"{_WINNER}.{c}").alias(c) for c in carry],
        *([versions] if versions else []),
    )
