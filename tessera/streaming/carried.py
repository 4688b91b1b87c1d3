"""Streams that carry one small row per key from micro-batch to micro-batch.

A micro-batch is an ordinary table, so windows over it run in the JVM and split
hot keys. What the next batch must know (a total, a count) is stored per key and
batch. Every attempt at a batch writes to folders of its own, and counts once its
state is complete; of several complete attempts, all equal, readers take one. A
batch that runs again after a failure so neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.streaming.io import run_batches_to_end

# Batches whose number is a multiple of this store the state of all keys, others that of their own keys.
SNAPSHOT_EVERY = 16


def _attempts(spark: SparkSession, out: str) -> dict[int, str]:
    """Per batch, the name of one attempt that was written to the end."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/state/*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    attempts = {}
    for name in sorted(mark.getPath().getParent().getName() for mark in found):
        attempts.setdefault(int(name.split("-")[0]), name)
    return attempts


def _state_before(spark: SparkSession, out: str, batch_id: int, keys: Sequence[str], schema: str) -> DataFrame:
    """The last stored row of each key, from batches before ``batch_id``."""
    earlier = {b: name for b, name in _attempts(spark, out).items() if b < batch_id}
    if not earlier:  # the filter tells the planner that there are no rows, so a join with them needs no shuffle
        return spark.createDataFrame([], schema).where(F.lit(False))
    snapshot = max(b for b in earlier if b % SNAPSHOT_EVERY == 0)
    rows = spark.read.parquet(*[f"{out}/state/{name}" for b, name in earlier.items() if b >= snapshot])
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("last"))
    return last.select(*keys, "last.*")


def run_carrying(stream: DataFrame, out: str, keys: Sequence[str], state_schema: str,
                 attach: Callable[[DataFrame, DataFrame], DataFrame],
                 carry: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``stream`` until its input is consumed; return all results below ``out`` so far.

    ``attach(batch, state)`` gives a batch's results from its rows and the state of earlier
    batches. ``carry(results)`` gives the new state of the batch's keys, with the columns of
    ``state_schema``. A batch reads the state of every key once, so let it hold many rows."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        state = _state_before(session, out, batch_id, keys, state_schema)
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        attach(batch, state).write.parquet(f"{out}/results/{name}")
        held = carry(session.read.parquet(f"{out}/results/{name}"))
        if batch_id % SNAPSHOT_EVERY == 0:
            held = held.unionByName(state.join(held.select(*keys), list(keys), "left_anti"))
        held.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{out}/state/{name}")

    run_batches_to_end(stream, handle, f"{out}/_checkpoints/results", mode="append")
    names = _attempts(spark, out).values()
    if not names:
        return attach(spark.createDataFrame([], stream.schema), spark.createDataFrame([], state_schema))
    return spark.read.parquet(*[f"{out}/results/{name}" for name in names])
