"""Partitioned Parquet tables that support overwrite, append and merge by key."""

import json
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from bridgeflow import schemas
from bridgeflow.functions.literals import literal, is_in
from bridgeflow.functions.times import from_micros, utc_day
from bridgeflow.operators.frames import aggregate, compare_by_key, union_all
from bridgeflow.operators.joins import (
    semi_join_keys,
    prepare_join_keys,
    drop_unchanged_rows,
    anti_join_large,
)
from bridgeflow.operators.placement import ALL_ROWS, NO_ROWS, rebalance_for_write
from bridgeflow.session import LEDGER_SETTINGS, apply_default_settings
from bridgeflow.sources.folders import Folder, TempDirectory
from bridgeflow.sources.scratch import materialize

# UTC dates to filter on, or None for all dates.
Days = Collection[date] | None

_STARTED_MARKER = "_started"
_COMPLETE_MARKER = "_complete"
_JOURNALS_DIR = "_journals"
_PARTITIONED_DIR = "placed"
_UNPARTITIONED_DIR = "loose"
_PLAN_FILE = "_plan.json"
_APPLIED_MARKER = "_applied"

# Outside object stores, listing a few hundred directories on the driver is faster than a Spark job.
_FAST_LISTING_SCHEMES = ("file", "hdfs")
_FAST_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512"
}


@dataclass(frozen=True)
class DayPartition:
    """A partition column `name` that holds the UTC date of the `timestamp` column."""

    name: str
    timestamp: str


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, merge key, partition columns and sort order within files."""

    schema: StructType
    key: Sequence[str] = ()
    day: DayPartition | None = None
    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()

    @property
    def partitions(self) -> list[str]:
        return [*([self.day.name] if self.day else []), *self.partition_by]

    @property
    def stored_schema(self) -> StructType:
        return schemas.build_struct(
            self.schema, **({self.day.name: schemas.DATE} if self.day else {})
        )


def collect_distinct_days(df: DataFrame, day_expr: str) -> list[date]:
    """Collect the distinct non-null dates produced by the SQL expression `day_expr`."""
    return [day for (day,) in df.selectExpr(day_expr).distinct().collect() if day]


class StoredTable:
    """A plain partitioned Parquet table that supports one writer at a time.

    A merge first stages its rows in a journal, using the table's layout. For insert-only
    partitions, the staged files are moved into the table. Partitions with updates or deletes have
    their retained rows staged too, and are rewritten from the journal by dynamic partition
    overwrite. Neither step is atomic, so `read` overlays the journal on the table until both
    finish. If a job is interrupted mid-commit, the next write completes that commit.

    Reads never modify files. A DataFrame from `read` is valid until a `replace` or `merge` ends.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        if not layout.partitions:
            raise ValueError(f"{path}: a stored table needs a partition column")
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        apply_default_settings(spark, LEDGER_SETTINGS)
        if self.folder.scheme in _FAST_LISTING_SCHEMES:
            apply_default_settings(spark, _FAST_LISTING_SETTINGS)

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self.folder.has(_COMPLETE_MARKER)

    def read(
        self,
        since: datetime | None = None,
        until: datetime | None = None,
        days: Days = None,
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist.

        `since` (inclusive), `until` (exclusive) and `days` filter on the partitioning timestamp
        and prune all other date partitions.
        """
        if not self.exists():
            return self._no_rows()
        # List journals first, so a file moved into the table concurrently is never silently missed.
        pending = [
            (self._journal_rows(journal), plan)
            for journal, plan in self._open_journals()
        ]
        df, day = self._load(self.path), self.layout.day
        for journal_df, plan in pending:
            is_rewritten = is_in(self._partition_label(), plan["losing"])
            df = df.filter(f"NOT {is_rewritten}").unionByName(journal_df)
        df = self._on_days(df, days)
        if since:
            bound = literal(since)
            df = df.filter(
                f"{day.name} >= {utc_day(bound)} AND {day.timestamp} >= {bound}"
            )
        if until:
            bound = literal(until)
            df = df.filter(
                f"{day.name} <= {utc_day(bound)} AND {day.timestamp} < {bound}"
            )
        return df.selectExpr(*self.layout.schema.names)

    def high_water_mark(self) -> datetime | None:
        """Return the latest value of the partitioning timestamp."""
        return max(self.high_water_marks().values(), default=None)

    def high_water_marks(self) -> dict[str, datetime]:
        """Return the high-water mark per subpartition value, reading only its latest date."""
        day, marks = self.layout.day, {}
        group_expr = next(iter(self.layout.partition_by), "''")

        def update_marks(df: DataFrame) -> None:
            latest_df = aggregate(
                df, [group_expr], micros=f"unix_micros(max({day.timestamp}))"
            )
            marks.update(
                (name, from_micros(micros))
                for name, micros in latest_df.dropna().collect()
            )

        if self._open_journals():
            update_marks(self.read())
        elif self.exists():
            # An emptied partition still has a directory, so fall back to the previous date.
            pending = self._day_folders()
            while pending := {
                n: paths for n, paths in pending.items() if paths and n not in marks
            }:
                update_marks(
                    self._load(
                        *(paths.pop() for paths in pending.values()), basePath=self.path
                    )
                )
        return marks

    def replace(self, df: DataFrame, scattered: str = ALL_ROWS) -> None:
        """Overwrite the entire table with `df`.

        If most rows are already colocated by partition, pass a `scattered` predicate matching
        those that are not, so the rest may avoid a shuffle; see `rebalance_for_write`.
        """
        if self.folder.has(_STARTED_MARKER):
            with self._journal() as journal:
                self._by_partition(df, scattered).write.parquet(
                    f"{journal.path}/{_UNPARTITIONED_DIR}"
                )
                self._finish_stopped_swaps()
                self._commit(journal, self._partitions_of(self._scan()))
        elif self.folder.entries():
            raise FileExistsError(f"{self.path} holds something other than this table")
        else:
            self.folder.write_text(_STARTED_MARKER)
            self._write(self._by_partition(df, scattered), self.path, "append")
        self.folder.write_text(_COMPLETE_MARKER)

    def append(self, df: DataFrame, scattered: str = ALL_ROWS) -> None:
        """Append `df` without modifying existing files. For `scattered`, see `replace`."""
        if not self.exists():
            self.replace(df, scattered)
            return
        if self._open_journals():
            df = materialize(df)
            self._finish_stopped_swaps()
        self._write(self._by_partition(df, scattered), self.path, "append")

    def insert_new(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet. `df` must have one row per key."""
        if self.exists():
            self.append(
                anti_join_large(materialize(df), self.read(), self.layout.key), NO_ROWS
            )
        else:
            self.replace(df)

    def merge(
        self, df: DataFrame, replacing: DataFrame | None = None, days: Days = None
    ) -> None:
        """Upsert `df` by key across all date partitions. `df` must have one row per key.

        If given, `replacing` holds values for a subset of the key columns. Exactly the existing
        rows that match it are deleted, even if `df` has no replacement for them.
        Only partitions with updates or deletes are rewritten. Others are scanned for keys only, or
        pruned if the key determines the date or the caller passes the `days` of the old rows.
        """
        if not self.exists():
            self.replace(df)
            return
        keys_df = None if replacing is None else materialize(replacing.distinct())
        day = self.layout.day
        with self._journal() as journal:
            self._write(
                self._by_partition(df), f"{journal.path}/{_PARTITIONED_DIR}", "append"
            )
            self._finish_stopped_swaps()
            if keys_df is None:
                keys_df = self._journal_rows(journal).select(*self.layout.key)
            if days is None and day and day.timestamp in keys_df.columns:
                days = collect_distinct_days(keys_df, utc_day(day.timestamp))
            target_df = self._scan()
            keys_df = prepare_join_keys(keys_df, self._on_days(target_df, days))
            matched_df = self._on_days(target_df, days).join(
                keys_df, keys_df.columns, "left_semi"
            )
            if to_rewrite := self._partitions_of(matched_df):
                affected_df = target_df.filter(
                    is_in(self._partition_label(), to_rewrite)
                ).drop("_path")
                retained_df = affected_df.join(keys_df, keys_df.columns, "left_anti")
                retained_df.write.parquet(f"{journal.path}/{_UNPARTITIONED_DIR}")
            self._commit(journal, to_rewrite)

    def synchronize(
        self, df: DataFrame, within: DataFrame | None = None, days: Days = None
    ) -> DataFrame:
        """Sync the table to `df`, writing only changes, and return the changed old/new row pairs.

        If given, `within` holds values for a subset of the key columns. Existing rows that do not
        match it or fall outside `days` are left unchanged. Without `within`, `df` is read twice.
        """
        target_df = self.read(days=days)
        df = schemas.conform_to_schema(df, self.layout.schema, self.path)
        if within is None:
            target_df, df = drop_unchanged_rows(target_df, df, self.layout.key)
        else:
            target_df = semi_join_keys(target_df, within)
        changes_df = materialize(
            compare_by_key(target_df, df, self.layout.key).filter("differs")
        )
        self.apply(changes_df)
        return changes_df

    def apply(self, changes_df: DataFrame, *extra_exprs: str) -> None:
        """Replace each key's `old` row with its `new` row plus the SQL columns in `extra_exprs`."""
        day = self.layout.day
        self.merge(
            changes_df.filter("new IS NOT NULL").selectExpr("new.*", *extra_exprs),
            replacing=changes_df.filter("old IS NOT NULL").selectExpr(*self.layout.key),
            days=(
                collect_distinct_days(changes_df, utc_day(f"old.{day.timestamp}"))
                if day
                else None
            ),
        )

    def _no_rows(self) -> DataFrame:
        fields = self.layout.schema.fields
        null_exprs = [
            f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _by_partition(self, df: DataFrame, scattered: str = ALL_ROWS) -> DataFrame:
        """Rebalance `df` and select the stored columns. `scattered` may reference other columns."""
        layout = self.layout
        schemas.conform_to_schema(df, layout.schema, self.path)
        if layout.day:
            df = df.withColumn(layout.day.name, expr(utc_day(layout.day.timestamp)))
        return rebalance_for_write(df, layout.partitions, scattered).selectExpr(
            *layout.stored_schema.names
        )

    def _partition_label(self) -> str:
        return f"concat_ws('/', {', '.join(self.layout.partitions)})"

    def _load(self, *paths: str, **options: str) -> DataFrame:
        return (
            self.spark.read.options(**options)
            .schema(self.layout.stored_schema)
            .parquet(*paths)
        )

    def _scan(self) -> DataFrame:
        """Scan the table's data files, ignoring journals, and add each row's file as `_path`."""
        return self._load(self.path).selectExpr("*", "_metadata.file_path AS _path")

    def _on_days(self, df: DataFrame, days: Days) -> DataFrame:
        return df if days is None else df.filter(is_in(self.layout.day.name, days))

    def _day_folders(self) -> dict[str, list[str]]:
        """Map each subpartition value ('' if there are none) to its directories in date order."""
        paths_by_value = defaultdict(list)
        for name in self.folder.entries():
            if name.startswith(f"{self.layout.day.name}="):
                day_dir = self.folder.child(name)
                for subdir in day_dir.entries() if self.layout.partition_by else [""]:
                    paths_by_value[unquote(subdir.partition("=")[2])].append(
                        f"{day_dir.path}/{subdir}"
                    )
        return paths_by_value

    def _partitions_of(self, scanned_df: DataFrame) -> dict[str, str]:
        """Map the label of each partition in `scanned_df` to its relative directory."""
        depth = len(self.layout.partitions)
        files = aggregate(
            scanned_df, [self._partition_label()], file="max(_path)"
        ).collect()
        return {
            label: unquote("/".join(file.split("/")[-depth - 1 : -1]))
            for label, file in files
        }

    @contextmanager
    def _journal(self) -> Iterator[Folder]:
        """Yield a new journal and remove it on exit, unless its commit started but did not finish."""
        journal = TempDirectory(self.spark, f"{self.path}/{_JOURNALS_DIR}")
        try:
            yield journal
        finally:
            if journal.has(_APPLIED_MARKER) or not journal.has(_PLAN_FILE):
                journal.remove()

    def _journal_rows(
        self, journal: Folder, partition_filter: str = "true"
    ) -> DataFrame:
        """Read a journal's unpartitioned rows plus partitioned rows matching `partition_filter`."""
        filters_by_dir = {
            _PARTITIONED_DIR: partition_filter,
            _UNPARTITIONED_DIR: "true",
        }
        return union_all(
            self._load(f"{journal.path}/{subdir}").filter(condition)
            for subdir, condition in filters_by_dir.items()
            if journal.has(subdir)
        )

    def _commit(self, journal: Folder, losing: dict[str, str]) -> None:
        """Overwrite the partitions in `losing` from the journal and append its remaining rows."""
        partitioned_dir = journal.child(_PARTITIONED_DIR)
        emptied = {
            label: path
            for label, path in losing.items()
            if not partitioned_dir.has(path)
        }
        if emptied:
            labels_df = self._load(f"{journal.path}/{_UNPARTITIONED_DIR}").selectExpr(
                self._partition_label()
            )
            for (label,) in labels_df.distinct().collect():
                emptied.pop(label, None)
        plan = {"losing": losing, "emptied": list(emptied.values())}
        journal.write_text(_PLAN_FILE, json.dumps(plan))
        self._swap_in(journal, **plan)

    def _swap_in(
        self, journal: Folder, losing: dict[str, str], emptied: list[str]
    ) -> None:
        if journal.has(_UNPARTITIONED_DIR):
            df = self._journal_rows(journal, is_in(self._partition_label(), losing))
            self._write(
                rebalance_for_write(df, self.layout.partitions, NO_ROWS),
                self.path,
                "overwrite",
            )
        for partition in emptied:
            empty_df = self._no_rows().drop(*self.layout.partitions)
            empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")
        journal.child(_PARTITIONED_DIR).move_into(
            self.folder, staying=set(losing.values())
        )
        journal.write_text(_APPLIED_MARKER)

    def _open_journals(self) -> list[tuple[Folder, dict]]:
        """Return a (journal, plan) pair for each commit that has started but not finished."""
        journals_dir = self.folder.child(_JOURNALS_DIR)
        return [
            (journal, json.loads(plan_json))
            for journal in map(journals_dir.child, journals_dir.entries())
            if (plan_json := journal.read_text(_PLAN_FILE))
            and not journal.has(_APPLIED_MARKER)
        ]

    def _finish_stopped_swaps(self) -> None:
        for journal, plan in self._open_journals():
            self._swap_in(journal, **plan)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        """Write one file per task and partition. Rebalance `df` first to avoid small files."""
        partition_cols = self.layout.partitions
        (
            df.sortWithinPartitions(*partition_cols, *self.layout.cluster_by)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(path, mode=mode, partitionBy=partition_cols)
        )
