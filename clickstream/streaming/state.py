"""Batch-id-versioned Parquet tables for ``foreachBatch`` state.

Each micro-batch writes its rows of a table to ``<root>/<table>/epoch=<id>``
(overwriting whatever an earlier attempt of the same batch left there) and
then records ``<root>/_commits/<id>``. Batches are committed in order. Readers
only see committed epochs below the batch being processed, so replaying a batch
after a failure recomputes exactly the same output, and a half-written attempt
is never read.

Tables are logs of per-batch rows: a counter table holds per-batch deltas and
its current value is their sum; a set table holds the members added by each
batch. A snapshot merges what all earlier batches stored. A batch reads the
newest snapshot and the batches since, however many there were before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class VersionedTables:
    """A folder of batch-versioned Parquet tables with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)

    def _exists(self, name: str) -> bool:
        return self._fs.exists(self._path_cls(f"{self.root}/{name}"))

    def _mark(self, folder: str, epoch: int) -> None:
        self._fs.mkdirs(self._path_cls(f"{self.root}/{folder}"))
        self._fs.create(self._path_cls(f"{self.root}/{folder}/{epoch}"), True).close()

    def _marks(self, folder: str) -> list[int]:
        if not self._exists(folder):
            return []
        return sorted(int(status.getPath().getName()) for status in self._fs.listStatus(self._path_cls(f"{self.root}/{folder}")))

    def committed(self) -> list[int]:
        """Committed batch ids, ascending."""
        return self._marks("_commits")

    def is_committed(self, epoch: int) -> bool:
        return self._exists(f"_commits/{epoch}")

    def commit(self, epoch: int) -> None:
        """Mark ``epoch`` as complete; written after all of its tables."""
        self._mark("_commits", epoch)

    def write(self, table: str, epoch: int, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/{table}/epoch={epoch}")

    def write_snapshot(self, table: str, before: int, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        """Store ``df`` as the merged rows of all batches below ``before``."""
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.root}/_snapshots/{table}/rows/{before}")
        self._mark(f"_snapshots/{table}/complete", before)

    def read(self, table: str, schema: StructType, before: int | None = None,
             partition_filter: Column | None = None) -> DataFrame:
        """Rows of ``table`` from committed epochs (below ``before`` if given)."""
        if before is None:
            before = max(self.committed(), default=-1) + 1
        merged = max((s for s in self._marks(f"_snapshots/{table}/complete") if s <= before), default=0)
        path, parts = f"{self.root}/{table}", []
        if merged:
            parts.append(self.spark.read.schema(schema).parquet(f"{self.root}/_snapshots/{table}/rows/{merged}"))
            since = [f"{path}/epoch={e}" for e in range(merged, before) if self._exists(f"{table}/epoch={e}")]
        else:
            since = [path] if before and self._exists(table) else []
        if since:
            full = StructType([*schema.fields, StructField("epoch", LongType())])
            parts.append(self.spark.read.schema(full).option("basePath", path).parquet(*since).where(F.col("epoch") < before))
        rows = self.spark.createDataFrame([], schema)
        for i, part in enumerate(parts):
            part = part if partition_filter is None else part.where(partition_filter)
            part = part.select(*schema.fieldNames())
            rows = rows.union(part) if i else part
        return rows
