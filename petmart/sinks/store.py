"""A versioned table store on shared storage, replaced as a set.

Every write goes to a fresh version folder ``<root>/<table>/v=<version>``;
nothing is overwritten in place. A set of tables becomes visible only when a
commit record naming all of their folders is written to
``<root>/_commits/commit=<version>``. Readers take, per table, the folder of
the latest commit. A job that dies half way therefore leaves the previous
set readable and complete, and a rerun writes a new set instead of patching
the old one. Spark's output committer moves files into place only when a
write job succeeds, so a failed write leaves no visible rows.

A commit can also append: its folders then join those already current. A
commit may record the version of the data its tables were built from, by which
a later run tells whether they are still up to date.

Old versions are left in place; pruning them is a retention decision for
whoever owns the storage.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petmart.session import work_dir

COMMITS = "_commits"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("sort_key", T.ArrayType(T.StringType()), True),
    T.StructField("built_from", T.StringType(), True),
    T.StructField("appended", T.BooleanType(), False),
])


class NotPublished(LookupError):
    """A table was asked for that no commit of the store names."""


@dataclass(frozen=True)
class Published:
    """The current folders of a table and the version of the data they were built from."""

    paths: tuple[str, ...]
    built_from: str | None


def new_version() -> str:
    """A version id that sorts in creation order."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables under one root folder, published together through commit records."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, df: DataFrame, sort_key: Sequence[str] = (),
              partition_by: Sequence[str] = (), version: str | None = None) -> str:
        """Write ``df`` as a new version of ``name``; returns its folder (not yet committed).

        With a sort key the rows are range-partitioned and sorted on it, so
        part files in name order hold ascending, non-overlapping key ranges:
        reading files in name order and rows in file order gives key order.
        """
        path = f"{self.root}/{name}/v={version or new_version()}"
        if sort_key:
            keys = [F.col(k).asc_nulls_first() for k in sort_key]
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, paths: Mapping[str, str], sort_keys: Mapping[str, Sequence[str]] | None = None,
               version: str | None = None, built_from: str | None = None, append: bool = False) -> str:
        """Make the written folders current, all at once: in place of their tables' earlier
        folders or, with ``append``, beside them."""
        sort_keys = sort_keys or {}
        version = version or new_version()
        rows = [(name, path, list(sort_keys.get(name, ())) or None, built_from, append)
                for name, path in paths.items()]
        (self.spark.createDataFrame(rows, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/{COMMITS}/commit={version}"))
        return version

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{COMMITS}")
        except Exception as err:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def published(self) -> dict[str, Published]:
        """What is current of each table (a few short rows per commit)."""
        commits = self._commits()
        if commits is None:
            return {}
        replaced = F.max(F.when(~F.col("appended"), F.col("commit"))).over(Window.partitionBy("table_name"))
        current = (commits.withColumn("_replaced", replaced)
                   .where(F.col("_replaced").isNull() | (F.col("commit") >= F.col("_replaced")))
                   .groupBy("table_name")
                   .agg(F.sort_array(F.collect_list("path")).alias("paths"),
                        F.max_by("built_from", "commit").alias("built_from")))
        return {r["table_name"]: Published(tuple(r["paths"]), r["built_from"]) for r in current.collect()}

    def has(self, names: Sequence[str], built_from: str | None = None) -> bool:
        """Whether all tables are published and, if a version is given, were built from it."""
        current = self.published()
        return all(n in current and built_from in (None, current[n].built_from) for n in names)

    def read(self, name: str) -> DataFrame:
        return self.read_all([name])[0]

    def read_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Several tables as of one moment; a table that is not published is an error."""
        current = self.published()
        missing = sorted(set(names) - set(current))
        if missing:
            raise NotPublished(f"no committed version of {', '.join(missing)} under {self.root}")
        return [self.spark.read.parquet(*current[n].paths) for n in names]

    def read_in_stored_order(self, name: str) -> DataFrame:
        """The table's rows with ``position`` = 1-based place in stored order.

        Stored order is part files in name order, rows in file order. Each
        row's index inside its file comes from the Parquet reader; a small
        table of per-file row counts, prefix-summed in file-name order, turns
        it into a global position. No step gathers the rows into one task.
        """
        df = self.read(name)
        cols = df.columns
        located = df.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
        counts = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
        return (located.join(F.broadcast(offsets), "_file")
                .select((F.col("_offset") + F.col("_row") + 1).cast("bigint").alias("position"), *cols))


def store_for(spark: SparkSession, source_dir: str, kind: str) -> TableStore:
    """The table store of one source folder: ``<work dir>/<kind>-<digest of the folder>``."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{work_dir(spark)}/{kind}-{digest}")
