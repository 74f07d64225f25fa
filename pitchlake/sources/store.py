"""A write-once, versioned table folder.

Each commit writes a complete new version below ``<root>/<name>/v=<version>``
and readers take the newest version that finished (has ``_SUCCESS``).  A rerun
therefore replaces a table's contents without deleting anything, a failed write
never becomes visible, and a merge can read the old version while writing the
new one.

Tables that belong together are written as a release, below
``<root>/<name>/r=<release>``.  Readers see none of it before the file
``<root>/_releases/<release>`` exists, which is written last.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf), jpath

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _finished(self, name: str) -> list[str]:
        """Folders of the finished versions of ``name``, oldest first."""
        fs, base = self._fs(self.table_path(name))
        found = fs.listStatus(base) if fs.exists(base) else []
        leaves = [s.getPath().getName() for s in found if s.isDirectory() and fs.exists(s.getPath().suffix("/_SUCCESS"))]
        released = self._releases() if any(leaf.startswith("r=") for leaf in leaves) else set()
        seen = [leaf for leaf in leaves if leaf.startswith("v=") or leaf.startswith("r=") and leaf[2:] in released]
        return [f"{self.table_path(name)}/{leaf}" for leaf in sorted(seen, key=lambda leaf: leaf[2:])]

    def _releases(self) -> set[str]:
        fs, base = self._fs(f"{self.root}/_releases")
        return {s.getPath().getName() for s in fs.listStatus(base)} if fs.exists(base) else set()

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest finished version of ``name``, or None."""
        return (self._finished(name) or [None])[-1]

    def versions(self, name: str) -> int:
        fs, base = self._fs(self.table_path(name))
        if not fs.exists(base):
            return 0
        return sum(1 for s in fs.listStatus(base) if s.getPath().getName().startswith("v="))

    def read(self, name: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame | None:
        path = self.latest_path(name)
        if path is None:
            return None
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.load(path)

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """The newest version of every table below ``name``, as one table."""
        fs, base = self._fs(self.table_path(name))
        parts = [s.getPath().getName() for s in fs.listStatus(base)] if fs.exists(base) else []
        paths = [p for p in (self.latest_path(f"{name}/{part}") for part in sorted(parts)) if p]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def partitions(self, name: str) -> dict[str, str]:
        """The folder of each partition of ``name``, in the newest version that has it."""
        found = {}
        for version in self._finished(name):
            fs, path = self._fs(version)
            found |= {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()}
        return found

    def read_partitions(self, name: str, schema: StructType) -> DataFrame:
        """A table kept by :meth:`replace_partitions`; empty before its first rows."""
        paths = sorted(self.partitions(name).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.table_path(name)).parquet(*paths).select(*schema.names)

    def replace_partitions(self, df: DataFrame, name: str, by: str) -> None:
        """Write the partitions that ``df`` has rows of; the files of all others stay as they are."""
        df.write.mode("errorifexists").partitionBy(by).parquet(f"{self.table_path(name)}/v={_new_version()}")

    def release(self, tables: dict[str, tuple[DataFrame, list[str]]]) -> None:
        """Write new versions of several tables, each partitioned by the given columns, that become visible at once.

        If any of them fails, readers stay on the old versions of all."""
        version = _new_version()
        for name, (df, by) in tables.items():
            df.write.mode("errorifexists").partitionBy(*by).parquet(f"{self.table_path(name)}/r={version}")
        fs, marker = self._fs(f"{self.root}/_releases/{version}")
        fs.create(marker, False).close()

    def commit(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        fmt: str = "parquet",
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return it read back."""
        path = f"{self.table_path(name)}/v={_new_version()}"
        writer = df.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        reader = self.spark.read.format(fmt).schema(df.schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
        if partition_by:
            reader = reader.option("basePath", path)
        return reader.load(path).select(*df.columns)
