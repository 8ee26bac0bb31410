"""Partitioned Parquet tables in the Spark catalog, with writes that are safe to abort and retry.

Each partition, usually a day, is stored in ``<location>/<column>=<value>/version=<n>``. The highest
version is current, and an empty version is a tombstone for a dropped partition, so the directory
alone describes the table. Spark first writes to a staging directory. An overwrite then renames each
staged partition to its next version and atomically updates its catalog location. An append is
recorded in ``_loads`` before its files are moved into the current version; that record survives
overwrites and is used to detect retries. Like Spark's streaming checkpoints, this requires a file
system with atomic renames.

Tables are external, so the catalog never deletes files. A :class:`Table` only deletes superseded
files that it wrote itself; those from earlier runs are listed by :meth:`Table.unused_folders`.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunsieve import files, workspace
from sunsieve.functions import literals
from sunsieve.functions.times import utc_date
from sunsieve.schemas import Columns, to_ddl

log = logging.getLogger(__name__)

LOAD_ID_COLUMN = "load_id"
FULL_LOAD_ID = "full"
# Number of superseded versions to retain per partition, for in-flight readers.
RETAINED_VERSIONS = 5
_MAX_SINGLE_TASK_ROWS = 100_000


class TableError(RuntimeError):
    """A table is missing or has an unexpected definition or contents."""


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, partitioning and sort order.

    Rows are partitioned by the UTC date of the ``day_of`` timestamp column. If ``buckets`` is set,
    they are hash-partitioned on ``cluster_by`` instead, so a key always maps to the same partition.
    """

    columns: Columns
    partition_column: str
    day_of: str
    cluster_by: tuple[str, ...] = ()
    buckets: int = 0

    @property
    def stored_columns(self) -> Columns:
        """The data columns, followed by the load ID and partition columns."""
        partition_type = "int" if self.buckets else "date"
        return {
            **self.columns,
            LOAD_ID_COLUMN: "string",
            self.partition_column: partition_type,
        }

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self.buckets:
            return F.pmod(F.hash(*self.cluster_by), F.lit(self.buckets))
        return utc_date(self.day_of)


class Table:
    """A handle to an existing table. Opening fails if the table is missing or its schema differs.

    Partitions are identified by their value as a string, with dates in ISO format.
    """

    def __init__(self, spark: SparkSession, name: str, layout: TableLayout) -> None:
        if not spark.catalog.tableExists(name):
            raise TableError(
                f"table {name} does not exist; set it up before starting the job"
            )
        if dict(spark.table(name).dtypes) != layout.stored_columns:
            raise TableError(
                f"table {name} must have the columns {to_ddl(layout.stored_columns)}"
            )
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if details["Type"] != "EXTERNAL":
            raise TableError(
                f"table {name} must be external, or the catalog would delete files"
            )
        self.spark = spark
        self.name = name
        self.layout = layout
        self.location = details["Location"]
        self._pointed: dict[str, int] = {}
        self._own: dict[tuple[str, int], list[files.ManagedFile]] = defaultdict(list)

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, layout: TableLayout, location: str
    ) -> Table:
        """Register the table in the catalog if absent, recovering any data in ``location``."""
        if spark.catalog.tableExists(name):
            return cls(spark, name, layout)
        ddl = to_ddl(layout.stored_columns)
        schema_path = f"{location}/_columns"
        if not files.glob(spark, f"{location}/*"):
            files.write_new_file(spark, location, "_columns", ddl)
        elif (
            not files.exists(spark, schema_path)
            or files.read_text(spark, schema_path) != ddl
        ):
            raise TableError(f"{location} is not empty, and holds no table of {ddl}")
        spark.sql(f"""
            CREATE TABLE {name} ({ddl}) USING parquet
            PARTITIONED BY ({layout.partition_column})
            LOCATION {literals.text(files.glob(spark, location)[0])}""")
        log.info("table created", extra={"table": name, "location": location})
        table = cls(spark, name, layout)
        table._point(table._versions(table.partitions()))
        return table

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str, layout: TableLayout) -> Table:
        """Create an empty, uniquely named table for this run in the shared workspace."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        return cls.create(
            spark, name, layout, workspace.make_unique_path(spark, prefix)
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all stored columns from the whole table or the given partitions."""
        df = self.spark.table(self.name)
        column = self.layout.partition_column
        if partitions is None:
            return df
        values = ", ".join(
            f"{self.layout.stored_columns[column]}('{part}')" for part in partitions
        )
        return df.filter(f"{column} IN ({values})" if partitions else "false")

    def content(self) -> DataFrame:
        """Read all rows, without the load ID and partition columns."""
        return self.read().select(*self.layout.columns)

    def partitions(self) -> set[str]:
        """Return all non-empty partitions."""
        return {
            part
            for part, version in self._versions().items()
            if self._files(part, version)
        }

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that ``rows`` would be written to."""
        partitions_df = rows.select(self.layout.partition().cast("string")).distinct()
        return {row[0] for row in partitions_df.collect()}

    def expect_rows(
        self, expected: int, partitions: Collection[str] | None = None
    ) -> None:
        """Raise unless the table, or the given partitions, contain exactly ``expected`` rows."""
        actual = self.read(partitions).count()
        if actual != expected:
            raise TableError(
                f"table {self.name} holds {actual} rows instead of {expected}"
            )

    def append(self, rows: DataFrame, load_id: str, at_most: int | None = None) -> None:
        """Append rows idempotently: reusing a ``load_id`` only completes the first attempt.

        ``at_most`` is an optional upper bound on the row count. Small inputs skip the shuffle.
        """
        prepared_df = self._labelled(rows, load_id)
        marker = f"{self.location}/_loads/{load_id}"
        if files.exists(self.spark, marker):
            self._deliver(
                f"{self.location}/{files.read_text(self.spark, marker)}", own=False
            )
        else:
            staging_dir = self._write(prepared_df, at_most)
            files.write_new_file(self.spark, dirname(marker), load_id, staging_dir.name)
            self._deliver(staging_dir.path, own=True)
            staging_dir.discard()

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        self._rewrite(self._labelled(rows, FULL_LOAD_ID), partitions)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str | Column],
        partitions: Collection[str],
        load_id: str = "upsert",
    ) -> None:
        """Insert rows, replacing all existing rows that match on ``keys``.

        Only ``partitions`` are read and rewritten. They must cover both the new rows and the rows
        being replaced.
        """
        merged_df = self._labelled(rows, load_id)
        if self._versions(partitions):
            join_keys = {
                f"_key{i}": F.col(k) if isinstance(k, str) else k
                for i, k in enumerate(keys)
            }
            old_df = self.read(partitions).withColumns(join_keys)
            new_df = rows.withColumns(join_keys)
            merged_df = merged_df.unionByName(
                old_df.join(new_df, list(join_keys), "left_anti").drop(*join_keys)
            )
        self._rewrite(merged_df, partitions)

    def drop(self, partitions: Collection[str]) -> None:
        """Drop partitions from the table. Their files are retained until :meth:`purge`."""
        if partitions:
            self._alter(f"DROP IF EXISTS {', '.join(map(self._clause, partitions))}")
        for part, version in self._versions(partitions).items():
            self._pointed.pop(part, None)
            if self._files(part, version):
                files.make_folder(self.spark, self._folder(part, version + 1))

    def purge(self) -> None:
        """Delete the superseded and dropped files that this instance wrote."""
        self._discard_own(self._versions({part for part, _ in self._own}), spare=0)

    def unused_folders(self) -> list[str]:
        """List the directories that still contain files of superseded or dropped partitions."""
        current = self._versions()
        data_dirs = {dirname(path) for path in self._files("*", "*")}
        return sorted(
            path
            for path in data_dirs
            if int(_parse_partition_value(path))
            < current[_parse_partition_value(dirname(path))]
        )

    def _labelled(self, rows: DataFrame, load_id: str) -> DataFrame:
        if not re.fullmatch(r"[a-z0-9_-]+", load_id):
            raise ValueError(f"load id {load_id!r} may only hold a-z, 0-9, '-' and '_'")
        cast_exprs = (
            f"cast(`{name}` AS {dtype})" for name, dtype in self.layout.columns.items()
        )
        return rows.selectExpr(*cast_exprs).withColumns(
            {
                LOAD_ID_COLUMN: F.lit(load_id),
                self.layout.partition_column: self.layout.partition(),
            }
        )

    def _write(
        self, rows: DataFrame, at_most: int | None = None
    ) -> files.ManagedFolder:
        """Write to a staging directory, with one file per small partition and more per large one."""
        column = self.layout.partition_column
        sort_columns = [column, *self.layout.cluster_by, self.layout.day_of]
        if at_most is not None and at_most <= _MAX_SINGLE_TASK_ROWS:
            rows = rows.coalesce(1).sortWithinPartitions(*sort_columns)
        elif self.layout.cluster_by:
            # Salt with the source partition ID so that even duplicate rows are spread across tasks.
            salted_df = rows.withColumn("_task", F.spark_partition_id())
            rows = salted_df.repartitionByRange(*sort_columns, "_task").drop("_task")
            rows = rows.sortWithinPartitions(*sort_columns)
        else:
            rows = rows.hint("rebalance", column)
        staging_dir = files.ManagedFolder(self.spark, self.location, "_draft")
        rows.write.parquet(staging_dir.path, partitionBy=column, compression="zstd")
        return staging_dir

    def _deliver(self, staging_path: str, own: bool) -> None:
        """Move a recorded load's remaining staged files into the current partition versions."""
        staged_files = self._drafted(staging_path)
        existing = self._versions(staged_files)
        versions = dict.fromkeys(staged_files, 0) | existing
        for part in staged_files.keys() - existing.keys():
            files.make_folder(self.spark, self._folder(part, 0))
        self._point(versions, moved=[part for part in existing if existing[part]])
        for part, paths in staged_files.items():
            for path in paths:
                target = f"{self._folder(part, versions[part])}/{basename(path)}"
                files.rename(self.spark, path, target)
                if own:
                    self._own[part, versions[part]].append(
                        files.ManagedFile(self.spark, target)
                    )
        self.spark.catalog.refreshTable(self.name)

    def _rewrite(self, rows: DataFrame, partitions: Collection[str] | None) -> None:
        old_versions = self._versions(partitions)
        snapshot = {
            part: self._files(part, version) for part, version in old_versions.items()
        }
        if old_versions:
            # Spark's cached file listing may predate an append by another process.
            self.spark.catalog.refreshTable(self.name)
        staging_dir = self._write(rows)
        staged_files = self._drafted(staging_dir.path)
        if partitions is not None and not staged_files.keys() <= set(partitions):
            raise TableError(
                f"rows for {self.name} lie outside the partitions to be replaced"
            )
        versions = {part: old_versions.get(part, -1) + 1 for part in staged_files}
        for part, paths in staged_files.items():
            if (
                part in old_versions
                and self._files(part, old_versions[part]) != snapshot[part]
            ):
                raise TableError(
                    f"{part} of {self.name} got new rows meanwhile; rewrite it later"
                )
            target = self._folder(part, versions[part])
            files.make_folder(self.spark, dirname(target))
            files.rename(self.spark, dirname(paths[0]), target)
            new_paths = (f"{target}/{basename(path)}" for path in paths)
            self._own[part, versions[part]] = [
                files.ManagedFile(self.spark, path) for path in new_paths
            ]
        self._point(versions, moved=old_versions)
        self.drop(old_versions.keys() - staged_files.keys())
        self._discard_own(versions, RETAINED_VERSIONS)
        staging_dir.discard()

    def _point(self, versions: Mapping[str, int], moved: Collection[str] = ()) -> None:
        """Register partition locations in the catalog, updating those listed in ``moved``."""
        locations = {
            part: f"LOCATION {literals.text(self._folder(part, version))}"
            for part, version in versions.items()
            if self._pointed.get(part) != version
        }
        if locations:
            clauses = (
                f"{self._clause(part)} {location}"
                for part, location in locations.items()
            )
            self._alter(f"ADD IF NOT EXISTS {' '.join(clauses)}")
        for part in locations.keys() & set(moved):
            self._alter(f"{self._clause(part)} SET {locations[part]}")
        self._pointed.update(versions)

    def _discard_own(self, current_versions: Mapping[str, int], spare: int) -> None:
        for part, version in list(self._own):
            if version + spare < current_versions.get(part, 0):
                for file in self._own.pop((part, version)):
                    file.discard()

    def _versions(self, partitions: Collection[str] | None = None) -> dict[str, int]:
        """Return the current version of each partition that has one."""
        all_versions = sorted(
            (int(_parse_partition_value(path)), _parse_partition_value(dirname(path)))
            for part in (["*"] if partitions is None else partitions)
            for path in files.glob(self.spark, self._folder(part, "*"))
        )
        return {part: version for version, part in all_versions}

    def _drafted(self, staging_path: str) -> dict[str, list[str]]:
        staged_files = defaultdict(list)
        for path in files.glob(
            self.spark, f"{staging_path}/{self.layout.partition_column}=*/*.parquet"
        ):
            staged_files[_parse_partition_value(dirname(path))].append(path)
        return staged_files

    def _files(self, part: str, version: int | str) -> list[str]:
        return files.glob(self.spark, f"{self._folder(part, version)}/*.parquet")

    def _folder(self, part: str, version: int | str) -> str:
        return (
            f"{self.location}/{self.layout.partition_column}={part}/version={version}"
        )

    def _clause(self, part: str) -> str:
        return f"PARTITION ({self.layout.partition_column} = {literals.text(part)})"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _parse_partition_value(path: str) -> str:
    return basename(path).partition("=")[2]
