"""Importance resampling: draw the documents that look most like a target collection.

Texts are described by hashed runs of one to three words. A run that is commoner in
the target than in the corpus has a positive gain, and a document weighs the sum of
the gains of its runs. A draw by weight plus Gumbel noise samples documents without
replacement, with chances that grow with their weights.

Runs are built from Arrow columns: the words of a block of texts are dictionary
encoded, and a longer run is the pair of a shorter one and the word after it. Only
distinct pairs are hashed. The corpus itself is read twice, once for the counts of
all buckets and once for the weights, and is never shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.ordered import global_positions
from tessera.llm.storage import Scratch, small_arrow_batches
from tessera.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
# Bytes between words; text is valid UTF-8, so whole characters match.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK_BYTES = 4 << 20  # texts are taken together up to this size, a longer one by itself


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of consecutive texts, each of a bounded size or a single text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        yield texts.slice(first, last - first)
        first = last


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values, the place of each value among them)."""
    coded = pa.array(codes).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def run_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text of each run, bucket of each run) for all runs of one to three words."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    flat, rows = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.greater(pc.binary_length(flat), 0)  # a separator at either end leaves an empty word
    flat, rows = flat.filter(real), rows.filter(real).to_numpy().astype(np.int64)
    coded = flat.dictionary_encode()
    vocabulary = coded.dictionary.cast(pa.binary()).to_pylist()
    after_space = [b" " + word for word in vocabulary]
    words = coded.indices.to_numpy().astype(np.int64)
    crc = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
    runs, starts = words, np.arange(len(words))  # a run's code, and the place of its first word
    found = [(rows, crc[runs] % BUCKETS)]
    for length in range(2, LONGEST_RUN + 1):
        goes_on = starts + length - 1 < len(words)
        goes_on[goes_on] = rows[starts[goes_on] + length - 1] == rows[starts[goes_on]]
        starts = starts[goes_on]
        pairs, runs = _distinct(runs[goes_on] * max(len(vocabulary), 1) + words[starts + length - 1])
        shorter, last = np.divmod(pairs, max(len(vocabulary), 1))
        crc = np.fromiter(map(zlib.crc32, map(after_space.__getitem__, last.tolist()), crc[shorter].tolist()),
                          np.int64, len(pairs))
        found.append((rows[starts], crc[runs] % BUCKETS))
    return (np.bincount(rows, minlength=len(texts)),
            np.concatenate([one for one, _ in found]), np.concatenate([one for _, one in found]))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often the runs of all texts (column ``text``) fall into each bucket; null texts have none."""
    small_arrow_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in _blocks(batch.column(0)):
                total += np.bincount(run_buckets(texts)[2], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "times"])

    rows = docs.select(F.coalesce("text", F.lit(""))).mapInArrow(count, "bucket long, times long").groupBy(
        "bucket").agg(F.sum("times").alias("times")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed target to corpus frequency, rounded down, per bucket."""
    wide, narrow = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * wide / ((s + 1) * narrow)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): doc_id, n_words, n_features and weight, the sum of its runs' gains."""
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for texts in _blocks(batch.column(1)):
                counts, rows, buckets = run_buckets(texts)
                order = np.argsort(rows, kind="stable")
                sums = np.concatenate(([0], np.cumsum(shared.value[buckets[order]])))
                features = np.bincount(rows, minlength=len(texts))
                ends = np.cumsum(features)
                parts.append((counts, features, sums[ends] - sums[ends - features]))
            columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def importance_resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20,
                        seed: int = 42) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words, by likeness to ``target``.

    ``docs`` holds doc_id long and text, ``target`` holds text; other columns are
    ignored. Returns every row's doc_id, n_words, n_features, weight, score and rank,
    which counts the drawn documents from the highest score and is null for the
    others. Ties go to the smaller doc_id. The noise depends on ``seed`` and doc_id
    alone, so a repeated run draws the same documents.

    Null and empty texts have no runs and weigh 0. Rows without a doc_id have no score
    and are never drawn. Rows that repeat a doc_id are drawn each by itself. An empty
    target or corpus is allowed.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = (noise.cast("double") + 0.5) / 4294967296.0
    scored = importance_weights(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise))).cast("long"))
    with Scratch(docs.sparkSession, "importance") as scratch:
        scored = scratch.store(scored, "scored")  # ranges are drawn from it and then filled, so it is read twice
        eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
        drawn = percent * scored.where(eligible).count() // 100
        ranked = global_positions(scored, [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id")], "rank")
    return ranked.withColumn("rank", F.when(eligible & (F.col("rank") <= drawn), F.col("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw 5 per cent of ``documents`` towards the texts of ``benchmark``."""
    drawn = importance_resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 5)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
