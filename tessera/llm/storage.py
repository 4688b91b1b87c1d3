"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import ensure_checkpoint_dir

BYTES_PER_ARROW_BATCH = 4 << 20


class Scratch:
    """Tables that one run writes below ``spark.checkpoint.dir`` and reads again.

    A written table cuts lineage and survives the loss of executors. Leaving the
    ``with`` block removes the tables made by :meth:`store`; a table made by
    :meth:`keep` stays, because the returned DataFrame still reads it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{ensure_checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self._made = False

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        if self._made:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/work")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` for the length of the run and return the written table."""
        self._made = True
        return self._written(df, f"{self.root}/work/{name}-{uuid.uuid4().hex[:6]}")

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` for good and return the written table."""
        return self._written(df, f"{self.root}/{name}")

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def small_arrow_batches(spark: SparkSession) -> None:
    """Bound the bytes sent to Python at once, so that long texts fit in memory; short rows are not affected."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(re.match(r"-?\d+", spark.conf.get(name))[0]) > BYTES_PER_ARROW_BATCH:
        spark.conf.set(name, BYTES_PER_ARROW_BATCH)
