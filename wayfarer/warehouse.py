"""Versioned tables in the shared folder, published through the Spark catalog.

Every load writes a new version folder, registers it as its own catalog table
(`name__v...`), checks what was written, and only then releases it.  The release is
one catalog entry that names the current version of every table, so several tables
change together in one catalog operation, and `Warehouse.tables` always gives one
complete set.  Views under the plain names follow for readers of SQL.  A failed or
interrupted load leaves the previous versions in place.  Appends and partition refreshes change the current version only: an
append adds files, a partition refresh points one partition at a new folder.
Old version folders are kept; removing them is a retention decision for the
operator.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayfarer.operators.quality import LoadRejected, enforce_not_null
from wayfarer.operators.relational import conform_to
from wayfarer.session import shared_root

# The catalog entry that names the current version of every table, one property each.
RELEASE = "_release"
VERSION_PROPERTY = "wayfarer.version."
_RELEASING = threading.Lock()

# One manifest entry per view swap or partition swap, kept beside the tables so
# a new application can register them again (see `Warehouse.recover`).
MANIFEST_SCHEMA = "kind string, at string, table string, version string, entry string"


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _spec(partition: dict[str, object]) -> str:
    return ", ".join(f"{k}={v!r}" if isinstance(v, str) else f"{k}={v}" for k, v in partition.items())


def _rows_view(version: str) -> str:
    """The view that shows readers the rows of a version."""
    return f"{version}__rows"


class Warehouse:
    """Tables of one warehouse: files under `root`, names in catalog `database`."""

    def __init__(self, spark: SparkSession, root: str, database: str = "wayfarer"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._pending: list | None = None
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    @classmethod
    def for_input(cls, spark: SparkSession, source_root: str, kind: str = "warehouse") -> "Warehouse":
        """The warehouse fed from one input folder, kept in the shared folder.

        Tables that an earlier application stored there are registered first, so a
        load never takes a stored table for a missing one.
        """
        tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:10]
        found = cls(spark, f"{shared_root(spark)}/wayfarer/{kind}/{tag}", f"wayfarer_{kind}_{tag}")
        found.recover()
        return found

    # ------------------------------------------------------------- catalog
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def release(self) -> dict[str, str]:
        """The version table that readers of each table see, all read at once."""
        if not self.spark.catalog.tableExists(f"{self.database}.{RELEASE}"):
            return {}
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(RELEASE)}").collect()
        found = {r["key"]: r["value"] for r in rows if r["key"].startswith(VERSION_PROPERTY)}
        return {key[len(VERSION_PROPERTY) :]: version for key, version in found.items()}

    def exists(self, table: str) -> bool:
        return table in self.release()

    def version_table(self, table: str) -> str | None:
        """Catalog name of the version that readers of `table` see, if any."""
        return self.release().get(table)

    def _describe(self, qualified: str, key: str) -> str | None:
        for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect():
            if r["col_name"] == key:
                return r["data_type"]
        return None

    def location(self, table: str) -> str | None:
        version = self.version_table(table)
        return self._describe(self.name(version), "Location") if version else None

    def tables(self, names: Iterable[str]) -> list[DataFrame]:
        """Several tables as one release left them, whatever is published meanwhile."""
        current = self.release()
        return [self.spark.table(self.name(_rows_view(current[n]) if n in current else n)) for n in names]

    def table(self, table: str) -> DataFrame:
        return self.tables([table])[0]

    def partition_columns(self, table: str) -> list[str]:
        version = self.version_table(table)
        if not version:
            return []
        cols = self.spark.catalog.listColumns(f"{self.database}.{version}")
        return [c.name for c in cols if c.isPartition]

    def _format(self, table: str) -> str:
        version = self.version_table(table)
        return (self._describe(self.name(version), "Provider") if version else None) or "parquet"

    def _new_folder(self, table: str) -> tuple[str, str]:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        vid = f"v{stamp}{uuid.uuid4().hex[:6]}"
        return vid, f"{self.root}/{table}/{vid}"

    # --------------------------------------------------------------- loads
    def write_version(
        self,
        table: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        bucket_by: tuple[int, str] | None = None,
        distinct_view: Sequence[str] = (),
    ) -> tuple[DataFrame, dict]:
        """Write `df` as a new, unpublished version; return it read back and its handle.

        `bucket_by` = (buckets, column) stores the version hash-bucketed and sorted
        by that column, so joins of two tables bucketed alike on it need no
        shuffle.  `distinct_view` names the columns that readers see when they are
        fewer than the stored ones; each of their rows then appears once.
        """
        vid, location = self._new_folder(table)
        version = f"{table}__{vid}"
        if bucket_by:
            # One task has all of a partition's bucket, so it becomes one file.
            df = df.repartition(*partition_by, F.pmod(F.hash(bucket_by[1]), F.lit(bucket_by[0])))
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "json":  # text repeats its field names in every row
            writer = writer.option("compression", "gzip")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            buckets, column = bucket_by
            writer.bucketBy(buckets, column).sortBy(column).option("path", location).saveAsTable(
                f"{self.database}.{version}"
            )
        else:
            writer.save(location)
            parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            data_cols = [f for f in df.schema.fields if f.name not in partition_by]
            part_cols = [df.schema[p] for p in partition_by]
            ddl = _ddl(StructType(data_cols + part_cols))
            self.spark.sql(
                f"CREATE TABLE {self.name(version)} ({ddl}) USING {fmt}{parts} LOCATION '{location}'"
            )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(version)} RECOVER PARTITIONS")
        written = self.spark.table(self.name(version)).select(*df.columns)
        data_cols = [f for f in df.schema.fields if f.name not in partition_by]
        ddl = _ddl(StructType(data_cols + [df.schema[p] for p in partition_by]))
        handle = {
            "table": table,
            "version": version,
            "columns": list(distinct_view) or df.columns,
            "distinct": bool(distinct_view),
            "ddl": ddl,
            "fmt": fmt,
            "location": location,
            "partition_by": list(partition_by),
            "bucket_by": list(bucket_by) if bucket_by else None,
        }
        return written, handle

    def bucketing(self, table: str) -> tuple[int, str] | None:
        """(buckets, column) of the current version, when it is bucketed."""
        version = self.version_table(table)
        if not version:
            return None
        n = self._describe(self.name(version), "Num Buckets")
        cols = self._describe(self.name(version), "Bucket Columns")
        if not n or not cols:
            return None
        return int(n), cols.strip("[]").split(",")[0].strip().strip("`")

    def _publish_release(self, handles: list[dict]) -> None:
        """Let readers see written versions, all from one moment on."""
        for handle in handles:
            cols = ", ".join(f"`{c}`" for c in handle["columns"])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name(_rows_view(handle['version']))} "
                f"AS SELECT {'DISTINCT ' if handle.get('distinct') else ''}{cols} FROM {self.name(handle['version'])}"
            )
        with _RELEASING:
            current = self.release() | {handle["table"]: handle["version"] for handle in handles}
            properties = ", ".join(f"'{VERSION_PROPERTY}{table}' = '{version}'" for table, version in current.items())
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name(RELEASE)} TBLPROPERTIES ({properties}) AS SELECT {len(current)} AS tables"
            )
        for handle in handles:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name(handle['table'])} "
                f"AS SELECT * FROM {self.name(_rows_view(handle['version']))}"
            )

    # ------------------------------------------------------------ manifest
    def _record(self, kind: str, handles: Iterable[dict], at_once: bool = False) -> None:
        """Note swaps in the manifest: now, or when the block of `recording` ends."""
        at = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
        rows = [(kind, at, handle["table"], handle["version"], json.dumps(handle)) for handle in handles]
        if self._pending is not None and not at_once:
            self._pending += rows
        else:
            self._write_manifest(rows)

    def _write_manifest(self, rows: list) -> None:
        folder = f"{self.root}/_manifest/{uuid.uuid4().hex}"
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(folder)

    @contextmanager
    def recording(self) -> Iterator["Warehouse"]:
        """Collect the manifest entries of the swaps inside the block and write them
        in one small job when it ends, failed or not."""
        outer = self._pending is not None
        if not outer:
            self._pending = []
        try:
            yield self
        finally:
            if not outer:
                rows, self._pending = self._pending, None
                if rows:
                    self._write_manifest(rows)

    def recover(self) -> list[str]:
        """Register again, from the manifest in storage, every table this catalog lacks
        or knows in an older version.

        A new application with a session-local catalog sees the same current
        versions, partition swaps and views as the application that wrote them, and
        a running one sees what another has published since.  Only entries of
        current versions leave the executors.  Returns the tables registered.
        """
        try:
            entries = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/_manifest/*")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # no manifest yet
                return []
            raise
        newest = entries.where("kind = 'version'").groupBy("table").agg(F.max_by("version", "at").alias("version"))
        rows = entries.join(newest, ["table", "version"]).collect()
        current = {}
        for r in sorted(rows, key=lambda r: (r["kind"] != "version", r["at"])):
            if r["kind"] == "version":
                current[r["table"]] = (json.loads(r["entry"]), [])
            else:
                current[r["table"]][1].append(json.loads(r["entry"]))
        registered, released = [], self.release()
        for table, (handle, partitions) in current.items():
            version = handle["version"]
            known = released.get(table)
            # Names hold the time of writing; a version not yet in the manifest is newer.
            if known and known[: len(table) + 24] >= version[: len(table) + 24]:
                continue
            if not self.spark.catalog.tableExists(f"{self.database}.{version}"):
                parts = handle["partition_by"]
                clause = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
                if handle["bucket_by"]:
                    n, col = handle["bucket_by"]
                    clause += f" CLUSTERED BY ({col}) SORTED BY ({col}) INTO {n} BUCKETS"
                self.spark.sql(
                    f"CREATE TABLE {self.name(version)} ({handle['ddl']}) USING {handle['fmt']}"
                    f"{clause} LOCATION '{handle['location']}'"
                )
                if parts:
                    self.spark.sql(f"ALTER TABLE {self.name(version)} RECOVER PARTITIONS")
                for p in partitions:
                    self._partition_location(version, p["spec"], p["folder"])
            registered.append(handle)
        if registered:
            self._publish_release(registered)
        return [handle["table"] for handle in registered]

    def _partition_location(self, version: str, spec: str, folder: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name(version)} ADD IF NOT EXISTS PARTITION ({spec}) LOCATION '{folder}'"
        )
        self.spark.sql(f"ALTER TABLE {self.name(version)} PARTITION ({spec}) SET LOCATION '{folder}'")
        self.spark.sql(f"REFRESH TABLE {self.name(version)}")

    def publish(
        self,
        table: str,
        df: DataFrame,
        not_null: Iterable[str] = (),
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
        bucket_by: tuple[int, str] | None = None,
        distinct_view: Sequence[str] = (),
    ) -> DataFrame:
        """Replace `table` with `df`: write a version, check it, then switch to it.

        Raises LoadRejected, leaving the current version in place, when a column of
        `not_null` holds a NULL.
        """
        written, handle = self.write_version(table, df, fmt, partition_by, bucket_by, distinct_view)
        enforce_not_null(written, list(not_null), f"{self.database}.{table}")
        self._publish_release([handle])
        self._record("version", [handle])
        return written

    def publish_versions(self, handles: Iterable[dict]) -> None:
        """Switch several tables together to versions already written and checked.

        Readers find either all of them or none.  The manifest names them before, in
        one write, so `recover` completes a switch that was cut short.
        """
        handles = list(handles)
        self._record("version", handles, at_once=True)
        self._publish_release(handles)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to `table` without touching existing ones (no merge, no de-duplication).

        Columns are matched by name and cast to the table's types.
        """
        version = self.version_table(table)
        if version is None:
            raise LoadRejected(f"{self.database}.{table} does not exist")
        target = self.spark.table(self.name(version))
        # insertInto keeps the table's partition and bucket layout; it matches by
        # position, which conform_to has fixed by name.
        conform_to(df, target.schema).write.insertInto(f"{self.database}.{version}")
        self.spark.sql(f"REFRESH TABLE {self.name(version)}")
        return self.table(table)

    def write_partition(
        self, table: str, df: DataFrame, partition: dict[str, object], not_null: Iterable[str] = ()
    ) -> tuple[DataFrame, dict]:
        """Write new rows for one partition of a table, not yet visible to readers.

        Returns the rows read back and their handle for `replace_partitions`.
        Raises LoadRejected for rows of `df` outside `partition`, and for a NULL in a
        column of `not_null`.
        """
        keys = list(partition)
        if self.partition_columns(table) != keys:
            raise LoadRejected(f"{self.database}.{table} is not partitioned by {keys}")
        inside = F.lit(True)
        for k, v in partition.items():
            inside = inside & F.col(k).eqNullSafe(F.lit(v))
        if df.where(~inside).limit(1).count():
            raise LoadRejected(f"rows outside partition {partition}")
        version = self.version_table(table)
        vid, folder = self._new_folder(f"{table}/_partitions")
        target = self.spark.table(self.name(version))
        rows = conform_to(df, target.schema).select(*[c for c in target.columns if c not in keys])
        fmt = self._format(table)
        bucket = self.bucketing(table)
        if bucket:
            # The partition's files carry the table's bucket layout, one file per bucket.
            buckets, column = bucket
            (
                rows.repartition(buckets, column)
                .write.mode("errorifexists")
                .format(fmt)
                .bucketBy(buckets, column)
                .sortBy(column)
                .option("path", folder)
                .saveAsTable(f"{self.database}.{table}__part_{vid}")
            )
        else:
            rows.write.mode("errorifexists").format(fmt).save(folder)
        written = self.spark.read.schema(rows.schema).format(fmt).load(folder)
        enforce_not_null(written, list(not_null), f"{self.database}.{table} {_spec(partition)}")
        written = written.select("*", *(F.lit(v).cast(target.schema[k].dataType).alias(k) for k, v in partition.items()))
        return written.select(*target.columns), {
            "table": table,
            "version": version,
            "spec": _spec(partition),
            "folder": folder,
        }

    def replace_partitions(self, handles: Iterable[dict]) -> None:
        """Show readers partitions written before; all others stay as they are."""
        handles = list(handles)
        self._record("partition", handles, at_once=True)
        for handle in handles:
            self._partition_location(handle["version"], handle["spec"], handle["folder"])

    def replace_partition(self, table: str, df: DataFrame, partition: dict[str, object]) -> DataFrame:
        """Replace one partition of a partitioned table, leaving the others as they are.

        A table that does not exist yet is created, partitioned by the keys of
        `partition`.  Returns the partition's new rows.
        """
        if not self.exists(table):
            self.publish(table, self.spark.createDataFrame([], df.schema), partition_by=list(partition))
        written, handle = self.write_partition(table, df, partition)
        self.replace_partitions([handle])
        return written


def reset_tables(warehouse: Warehouse, schemas: dict[str, str], layouts: dict[str, dict] | None = None) -> None:
    """Publish an empty version of every table in `schemas` (name -> DDL).

    `layouts` gives a table's `partition_by`, `bucket_by` and `distinct_view`, as
    `publish` takes them.  The previous versions stay on disk, so a reset can be
    undone by switching back.
    """
    for name, ddl in schemas.items():
        empty = warehouse.spark.createDataFrame([], ddl)
        warehouse.publish(name, empty, **(layouts or {}).get(name, {}))
