"""Token counts of documents in flat token files.

Such a file is one long run of token ids of fixed width. A special id ends each
document, and there is no index. Files are read in blocks, in parallel, and each
block reports where end ids stand. A document that crosses blocks begins after the
last end id of an earlier block, which a running maximum over the blocks of a file
carries forward; a running sum numbers the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.storage import Scratch

BLOCK_TOKENS = 4 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store of a path as Spark writes it, and the path inside that store."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def document_token_counts(spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2",
                          block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document of every file below ``folder``: path, document (from 0), first_token, n_tokens.

    End ids are not counted. Two end ids in a row enclose an empty document. Tokens
    after the last end id are one more document. An empty file has none, and bytes
    after the last whole token are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        "path", F.floor(F.col("length") / width).alias("tokens")).where("tokens > 0")
    blocks = files.select("path", "tokens", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(block_tokens).cast("long"))).alias("first"))

    def find_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, tokens, first in zip(*(column.to_pylist() for column in batch.columns)):
                store, inside = file_system(path)
                with store.open_input_file(inside) as file:
                    file.seek(first * width)
                    held = np.frombuffer(file.read(min(block_tokens, tokens - first) * width), dtype=dtype)
                ends = np.flatnonzero(held == end_id) + first
                if first + len(held) == tokens and held[-1] != end_id:
                    ends = np.append(ends, tokens)  # the last document may lack its end id
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))],
                    ["path", "first", "ends"])

    with Scratch(spark, "token-counts") as scratch:
        spread = blocks.repartition(F.col("path"), F.col("first"))
        found = scratch.keep(spread.mapInArrow(find_ends, "path string, first long, ends array<long>"), "ends")
    earlier = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "path", "first", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)).alias("begin"),
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("before"))
    lengths = F.transform("ends", lambda end, i: F.struct(
        (F.col("before") + i).alias("document"),
        F.when(i == 0, F.col("begin")).otherwise(F.get("ends", F.greatest(i - 1, F.lit(0))) + 1).alias("first_token"),
        end.alias("end")))
    return found.join(carried, ["path", "first"]).select("path", F.inline(lengths)).select(
        "path", "document", "first_token", (F.col("end") - F.col("first_token")).alias("n_tokens"))
