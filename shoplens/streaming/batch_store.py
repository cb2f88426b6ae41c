"""A table that grows by idempotent, committed batches.

Every batch writes its rows to ``{root}/{table}/batch={id}`` (replacing any
leftover of an earlier attempt) and then drops a commit marker
``{root}/_commits/{id}``. Readers see only committed batches, so a batch that
was interrupted before its marker is invisible and is simply written again;
a batch whose marker exists is skipped. This gives exactly-once merges for
micro-batches (``foreachBatch`` epoch ids) and for replayed batch loads on any
Hadoop-compatible shared file system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _fs(self):
        return self._path().getFileSystem(self._conf)

    def committed(self) -> list[int]:
        """Ids of committed batches, ascending."""
        fs = self._fs()
        marker_dir = self._path("_commits")
        if not fs.exists(marker_dir):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(marker_dir)
                      if s.getPath().getName().isdigit())

    def is_committed(self, batch_id: int) -> bool:
        return self._fs().exists(self._path("_commits", str(batch_id)))

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> None:
        """Write each table's batch slice, then commit; a committed batch is a no-op."""
        if self.is_committed(batch_id):
            return
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")
        self._fs().create(self._path("_commits", str(batch_id)), True).close()

    def read(self, name: str, schema: str) -> DataFrame:
        """Rows of all committed batches of a table, with their ``batch`` id."""
        folder = self._path(name)
        written = ({status.getPath().getName() for status in self._fs().listStatus(folder)}
                   if self._fs().exists(folder) else set())
        paths = [f"{self.root}/{name}/batch={i}" for i in self.committed() if f"batch={i}" in written]
        if not paths:
            return self.spark.createDataFrame([], schema + ", batch int")
        return (self.spark.read.option("basePath", f"{self.root}/{name}")
                .schema(schema + ", batch int").parquet(*paths))

    def next_batch_id(self) -> int:
        ids = self.committed()
        return (ids[-1] + 1) if ids else 0


def latest_per_key(df: DataFrame, keys: list[str], version: str = "batch") -> DataFrame:
    """Merge-on-read: the row of each key from its latest batch."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_v", F.row_number().over(w)).where(F.col("_v") == 1).drop("_v")
