"""Data-quality checks.

A check returns its violations: no rows means it passes.  The suite runner
counts the failures of many checks at once.  Row-level checks on one table
(not null, bounds, sign, predicate) are folded into a single aggregation
pass over that table; uniqueness needs one grouped count and a referential
check one anti join, whose parent side is broadcast when it is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


UNIQUE = "unique"
NOT_NULL = "not_null"
BETWEEN = "between"
NON_NEGATIVE = "non_negative"
RELATIONSHIPS = "relationships"
EXTREME_COLD = "extreme_cold"

# Daily minimum temperatures strictly below this are physically implausible.
EXTREME_COLD_LIMIT = -100.0


# -- violation queries -------------------------------------------------------
def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Every non-NULL value that occurs more than once, with its count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("unique_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def relationship_violations(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str, parent_bounded: bool = False
) -> DataFrame:
    """Rows whose non-NULL ``column`` equals no ``parent_column`` value exactly."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    keys = F.broadcast(keys) if parent_bounded else keys
    return df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def outside(column: str, low: float, high: float) -> Column:
    """Non-NULL values outside the inclusive bounds."""
    c = F.col(column)
    return c.isNotNull() & ~c.between(low, high)


def between_violations(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    return df.where(outside(column, low, high))


def negative_violations(df: DataFrame, column: str) -> DataFrame:
    """Values below zero, returned as ``negative_field``; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def extreme_cold(column: str = "temperature_2m_min") -> Column:
    return F.col(column) < F.lit(EXTREME_COLD_LIMIT)


# -- suites ------------------------------------------------------------------
@dataclass(frozen=True)
class Check:
    table: str
    column: str
    name: str
    low: float | None = None
    high: float | None = None
    parent: str | None = None
    parent_column: str | None = None
    parent_bounded: bool = False

    def row_failure(self) -> Column | None:
        """Per-row failure predicate for checks that look at one row."""
        c = F.col(self.column)
        if self.name == NOT_NULL:
            return c.isNull()
        if self.name == BETWEEN:
            return outside(self.column, self.low, self.high)
        if self.name == NON_NEGATIVE:
            return c < 0
        if self.name == EXTREME_COLD:
            return extreme_cold(self.column)
        return None


def with_failed_checks(df: DataFrame, checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """``df`` with ``failed_checks``, the ``column:check`` names that each row fails.

    Takes the checks that look at one row or its parent.  Here a NULL has no parent,
    so it fails its referential check.
    """
    failures = [(check, check.row_failure()) for check in checks]
    for number, check in enumerate(checks):
        if check.name == RELATIONSHIPS:
            found = f"__parent{number}"
            parents = tables[check.parent].select(F.col(check.parent_column).alias(check.column)).distinct()
            df = df.join(parents.withColumn(found, F.lit(True)), check.column, "left")
            failures.append((check, F.col(found).isNull()))
    names = [F.when(failure, F.lit(f"{c.column}:{c.name}")) for c, failure in failures if failure is not None]
    columns = [c for c in df.columns if not c.startswith("__parent")]
    return df.select(*columns, F.array_compact(F.array(*names)).alias("failed_checks"))


REPORT_COLUMNS = ["table_name", "column_name", "check_name", "failures", "status"]


def _status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))


def failure_counts(checks: Sequence[Check], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count and pass/fail status.

    Counts: unique, distinct non-NULL values occurring more than once;
    not_null, NULL rows; relationships, rows whose non-NULL value has no
    parent; between, non-NULL values outside the bounds; non_negative,
    values below zero; extreme_cold, values below the limit.
    """
    parts: list[DataFrame] = []
    order = {(c.table, c.column, c.name): i for i, c in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, table_checks in by_table.items():
        df = tables[table]
        row_level = [c for c in table_checks if c.row_failure() is not None]
        if row_level:
            counts = df.agg(
                *[F.count_if(c.row_failure()).alias(f"c{i}") for i, c in enumerate(row_level)]
            )
            stacked = F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c.table).alias("table_name"),
                            F.lit(c.column).alias("column_name"),
                            F.lit(c.name).alias("check_name"),
                            F.col(f"c{i}").alias("failures"),
                        )
                        for i, c in enumerate(row_level)
                    ]
                )
            )
            parts.append(counts.select(stacked.alias("r")).select("r.*"))
        for c in table_checks:
            if c.name == UNIQUE:
                failing = unique_violations(df, c.column)
            elif c.name == RELATIONSHIPS:
                failing = relationship_violations(df, c.column, tables[c.parent], c.parent_column, c.parent_bounded)
            else:
                continue
            parts.append(
                failing.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(c.table).alias("table_name"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.name).alias("check_name"),
                    "failures",
                )
            )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rank = F.create_map(
        *[x for (t, col, n), i in order.items() for x in (F.lit(f"{t}|{col}|{n}"), F.lit(i))]
    )
    return (
        report.withColumn("failures", F.col("failures").cast("bigint"))
        .withColumn("status", _status(F.col("failures")))
        .withColumn("__order", rank[F.concat_ws("|", "table_name", "column_name", "check_name")])
        .orderBy("__order")
        .drop("__order")
    )
