"""Exactly-once outputs for ``foreachBatch`` sinks.

Spark may run a micro-batch again after a failure, with the same batch id and
the same input rows.  Each batch writes its tables into a fresh attempt
folder and then drops a marker naming that attempt; a batch that already has
a marker is skipped, and readers only see marked attempts.  An attempt that
stopped half-way is never marked, so it is neither read nor repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BatchOutputs:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:020d}"

    def skip_committed(self, batch: DataFrame, batch_id: int) -> bool:
        """Whether the batch was committed before; if so it is read to its end,
        since Spark commits a batch's state only once its rows were read."""
        if self.committed_attempt(batch_id) is None:
            return False
        batch.write.format("noop").mode("overwrite").save()
        return True

    def committed_attempt(self, batch_id: int) -> str | None:
        path = self._Path(self._marker(batch_id))
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            data = bytearray()
            while True:
                b = stream.read()
                if b < 0:
                    break
                data.append(b)
        finally:
            stream.close()
        return data.decode("utf-8")

    def write(self, batch_id: int, tables: dict[str, DataFrame]) -> bool:
        """Write the batch's tables once; False when the batch was already committed."""
        if self.committed_attempt(batch_id) is not None:
            return False
        attempt = f"{self.root}/batch={batch_id:020d}/attempt={uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
        # Written under another name first: a marker is there whole or not at all.
        unfinished = self._Path(f"{attempt}/marker")
        out = self._fs.create(unfinished, False)
        try:
            out.write(bytearray(attempt.encode("utf-8")))
        finally:
            out.close()
        marker = self._Path(self._marker(batch_id))
        self._fs.mkdirs(marker.getParent())
        if not self._fs.rename(unfinished, marker):
            raise OSError(f"could not commit batch {batch_id} under {self.root}")
        return True

    def attempts(self) -> list[str]:
        commits = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(commits):
            return []
        ids = sorted(int(s.getPath().getName()) for s in self._fs.listStatus(commits))
        return [self.committed_attempt(i) for i in ids]

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Union of table ``name`` over every committed batch."""
        paths = [f"{a}/{name}" for a in self.attempts()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
