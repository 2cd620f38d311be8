"""Stored tables on Parquet: appended runs, full replacement and keyed upsert.

A table is one of two kinds.

*Appended tables* (bronze, quarantine) hold a folder for each run that wrote
them, batch job or micro-batch alike.  A run can be read by itself, and a
micro-batch that is replayed after a failure replaces its own folder only.
Rewriting such a table (to compact it, or to take rows out) starts a new
generation, a folder in which later runs go on.

*Versioned tables* (silver, gold) are written to a new folder each time.  The
table's log says which folder holds the current rows of each partition, so a
read is one scan over exactly these folders, however many writes came before.

A log entry is one small file, and only the newest is opened.  A failure before
it is written leaves the table as it was, and repeating the step gives the same
result.  Folders that the newest entry no longer names stay until the table's
owner removes them.

There is one writer for each table at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stratus.operators.joins import without_keys
from stratus.sinks.scratch import Scratch, shared_root

PARTITION_COLUMN = "reading_day"
GENERATION, RUN, VERSION, ENTRY = "stored_generation", "stored_run", "stored_version", "entry"
# For an appended table: its generation as version, and no layout.
LOG_SCHEMA = StructType(
    [StructField("day", DateType()), StructField("version", StringType()), StructField("layout", StringType())]
)
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def new_run_root(spark: SparkSession, prefix: str = "stratus-runs") -> str:
    """A fresh folder under the shared root for one job run's tables."""
    return f"{shared_root(spark)}/{prefix}/{uuid.uuid4().hex}"


def found(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _days(rows: DataFrame) -> set:
    """The partitions that ``rows`` fall into; a calendar fixes how many there can be."""
    return {row[0] for row in rows.select(PARTITION_COLUMN).distinct().collect()}


class TableStore:
    """Named tables stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._log(name) is not None or self._runs(name) is not None

    def read(self, name: str, days: DataFrame | None = None) -> DataFrame:
        """The table's current rows; with ``days``, only the partitions that table lists."""
        log = self._log(name)
        if log is None or log[0].layout is None:
            runs = self._runs(name)
            if runs is None:
                raise ValueError(f"no table {name!r} under {self.root}")
            return runs.drop(RUN)
        wanted = None if days is None else _days(days)
        return self._current(name, log, wanted).drop(PARTITION_COLUMN)

    # -- appended tables ----------------------------------------------------
    def _generation(self, name: str) -> str:
        log = self._log(name)
        if log and log[0].layout is not None:
            raise ValueError(f"table {name!r} is replaced or upserted, not appended to")
        return f"{self.path(name)}/{GENERATION}={log[0].version if log else 'first'}"

    def _runs(self, name: str) -> DataFrame | None:
        path = self._generation(name)
        rows = found(lambda: self.spark.read.option("basePath", path).parquet(path))
        return rows if rows is None else rows.withColumn(RUN, F.col(RUN).cast("string"))

    def read_run(self, name: str, run: str) -> DataFrame:
        """The rows that one run appended."""
        return self.spark.read.parquet(f"{self._generation(name)}/{RUN}={run}")

    def append(self, df: DataFrame, name: str, run: str | None = None) -> str:
        """Append rows as they are and return the run's name.

        A run that is written again under the same name replaces itself.
        """
        run = run or f"run-{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(f"{self._generation(name)}/{RUN}={run}")
        return run

    def rewrite(self, df: DataFrame, name: str, files: int | None = None) -> DataFrame:
        """Make ``df`` the whole content of an appended table; later runs are added to it.

        ``df`` may read the table itself: its rows go to a new generation, to which
        readers switch in one step once all of them are written.  Rows are shuffled into
        files of even size, whatever the number and size of the runs before.  If they
        already lie in even parts, ``files`` says how many files these may become at
        most, and nothing is shuffled.
        """
        self._generation(name)
        generation = f"generation-{uuid.uuid4().hex}"
        even = df.hint("rebalance") if files is None else df.coalesce(files)
        even.write.parquet(f"{self.path(name)}/{GENERATION}={generation}/{RUN}=rewritten")
        self._write_log(name, [(None, generation, None)])
        return self.read(name)

    def append_by_name(self, batch: DataFrame, name: str, text_columns: Sequence[str], run: str | None = None) -> str:
        """Append ``batch`` to an all-text table, matching columns by name.

        The table's columns are its stored ones, or ``text_columns`` if it is
        new.  A batch column that the table lacks fails before anything is
        written; a table column that the batch lacks is filled with NULL;
        duplicates are kept.  Returns the run's name.
        """
        stored = self._runs(name)
        columns = list(text_columns) if stored is None else [c for c in stored.columns if c != RUN]
        unknown = [c for c in batch.columns if c not in columns]
        if unknown:
            raise ValueError(f"batch columns {unknown} are not columns of table {name!r}")
        missing = StructType([StructField(c, StringType()) for c in columns if c not in batch.columns])
        values = [F.col(c).cast("string") if c not in missing.names else F.lit(None).cast("string") for c in columns]
        return self.append(batch.select(*[v.alias(c) for v, c in zip(values, columns)]), name, run)

    # -- versioned tables ---------------------------------------------------
    def _log_path(self, name: str) -> str:
        return f"{self.path(name)}.log"

    def _newest_entry(self, name: str) -> int | None:
        """The number of the newest log entry, from the names of the log's files."""
        log = found(lambda: self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path(name)))
        numbers = [int(n) for file in (log.inputFiles() if log else []) for n in re.findall(f"/{ENTRY}=([0-9]+)/", file)]
        return max(numbers, default=None)

    def _log(self, name: str) -> list | None:
        """The newest log entry: one row for each partition of the table."""
        newest = self._newest_entry(name)
        if newest is None:
            return None
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self._log_path(name)}/{ENTRY}={newest}").collect()

    def _write_log(self, name: str, rows: list[tuple]) -> None:
        path = f"{self._log_path(name)}/{ENTRY}={1 + (self._newest_entry(name) or 0)}"
        text = json.dumps([[day and day.isoformat(), version, layout] for day, version, layout in rows])
        log = self.spark.range(0, 1, 1, 1).select(F.explode(F.from_json(F.lit(text), "array<array<string>>")).alias("r"))
        columns = [F.col("r")[i].cast(field.dataType).alias(field.name) for i, field in enumerate(LOG_SCHEMA)]
        log.select(*columns).write.parquet(path)

    def _current(self, name: str, log: list, days: set | None = None) -> DataFrame:
        """Rows of all partitions, or of ``days``, with their partition column, in one scan."""
        layout, path = StructType.fromJson(json.loads(log[0].layout)), self.path(name)
        folders = [
            f"{path}/{VERSION}={row.version}/{PARTITION_COLUMN}={NO_DAY if row.day is None else row.day}"
            for row in log
            if row.version is not None and (days is None or row.day in days)
        ]
        if not folders:
            return self.spark.createDataFrame([], layout)
        return self.spark.read.schema(layout).option("basePath", path).parquet(*folders).select(*layout.names)

    def _write(self, rows: DataFrame, name: str, kept: list) -> None:
        """Write ``rows`` as a new version and log it together with the partitions ``kept`` as they are."""
        version, layout = uuid.uuid4().hex, rows.schema.json()
        path = f"{self.path(name)}/{VERSION}={version}"
        # A small day becomes one file and a large one several, whatever the number of tasks.
        rows.hint("rebalance", F.col(PARTITION_COLUMN)).write.partitionBy(PARTITION_COLUMN).parquet(path)
        written = _days(self.spark.read.schema(rows.schema).parquet(path))
        entry = [(r.day, r.version, layout) for r in kept if r.version is not None]
        # A table without rows keeps its columns.
        self._write_log(name, entry + [(day, version, layout) for day in written] or [(None, None, layout)])

    def replace_days(self, df: DataFrame, name: str, partition_by: Column, days: DataFrame) -> DataFrame:
        """Make ``df`` the whole content of the partitions that ``days`` lists; all others stay.

        A listed partition without rows in ``df`` ends; ``df`` must not have rows of others.
        """
        replaced = _days(days)
        kept = [row for row in self._log(name) or [] if row.day not in replaced]
        self._write(df.withColumn(PARTITION_COLUMN, partition_by), name, kept)
        return self.read(name)

    def replace(self, df: DataFrame, name: str, partition_by: Column | None = None) -> DataFrame:
        """Make ``df`` the table's whole content.

        With ``partition_by`` the table is split into partitions by day or
        month, so that later upserts rewrite only what they touch.
        """
        day = F.lit(None).cast("date") if partition_by is None else partition_by
        self._write(df.withColumn(PARTITION_COLUMN, day), name, [])
        return self.read(name)

    def upsert(
        self,
        source: DataFrame,
        name: str,
        key: Sequence[str],
        partition_by: Column,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge ``source`` into the stored table by ``key``.

        Without ``resolve`` a key present in both takes the source row, a
        source-only key is inserted and a target-only key keeps its row.
        ``resolve(rows)`` instead chooses one row per key among the stored
        and the new rows together (for example the newest version), so a
        late older version cannot overwrite a newer stored one.  Only the
        partitions that the source touches are read and rewritten, and
        repeating an upsert leaves the table unchanged.  A key must fix its
        partition: stored rows in other partitions are not looked at.
        """
        entries = self._log(name)
        rows = source.withColumn(PARTITION_COLUMN, partition_by)
        if entries is None:
            self._write(rows, name, [])
            return self.read(name)
        # The source is computed once; its days, its keys and its rows are then read from there.
        scratch = Scratch(self.spark, "upserts")
        rows = scratch.keep(rows, "source")
        touched = _days(rows)
        stored = self._current(name, entries, touched).select(*rows.columns)
        if resolve is None:
            merged = without_keys(stored, rows, key).unionByName(rows)
        else:
            merged = resolve(stored.unionByName(rows)).select(*rows.columns)
        self._write(merged, name, [entry for entry in entries if entry.day not in touched])
        scratch.drop("source")
        return self.read(name)
