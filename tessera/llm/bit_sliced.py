"""Exact top-k search by inner product over a bit-sliced index.

Vectors hold whole numbers. A block of vectors is stored by bit: for every
component, one bitmap per binary digit, with one bit per vector. The inner products
of a query with all vectors of a block are then sums of shifted slices, added with
full adders on whole bitmaps. The best rows are read off the result from its most
significant slice downward. Rows that tie at the boundary are settled by their id,
and the scores of the chosen rows are computed again from the numbers themselves.

Queries are taken in blocks of bounded size, and each block passes over all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.storage import Scratch
from tessera.tables import read_table

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 32       # per pass over a block; bounds the memory of the adders
QUERIES_PER_ROUND = 4096   # broadcast at once


class SlicedBlock:
    """The bit slices of some vectors of one length, rows in order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.lowest = self.vectors.min(axis=0)
        self.words = -(-len(ids) // 64)
        above = self.vectors.view(np.uint64) - self.lowest.view(np.uint64)  # differences may need all 64 bits
        self.slices = [[self._bitmap(column >> bit & 1) for bit in range(int(column.max()).bit_length())]
                       for column in above.T]

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        held = np.zeros(self.words * 64, dtype=np.uint8)
        held[:len(bits)] = bits
        return np.packbits(held, bitorder="little").view(np.uint64)

    def scores(self, queries: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of a number per query and row that orders rows as the inner product does.

        A negative factor counts the complement of a component, so all terms are sums.
        """
        full = ~np.uint64(0)
        columns: list[list[np.ndarray]] = []
        for factors, slices in zip(queries.T, self.slices):
            flip = np.where(factors < 0, full, np.uint64(0))[:, None]
            size = np.abs(factors).view(np.uint64)
            for bit in range(int(size.max()).bit_length()):
                taken = np.where(size >> bit & 1, full, np.uint64(0))[:, None]
                if not taken.any():
                    continue
                for place, bitmap in enumerate(slices):
                    while len(columns) <= bit + place:
                        columns.append([])
                    self._add(columns, bit + place, (bitmap ^ flip) & taken)
        total, place = [], 0
        while place < len(columns):
            column = columns[place]
            if len(column) == 2:
                one, other = column
                self._carry(columns, place + 1, one & other)
                column = [one ^ other]
            total.append(column[0] if column else np.zeros((len(queries), self.words), np.uint64))
            place += 1
        return total

    def _add(self, columns: list[list[np.ndarray]], place: int, bits: np.ndarray) -> None:
        """Put a slice at its place; three there become one and a carry."""
        column = columns[place]
        column.append(bits)
        if len(column) == 3:
            one, two, three = column
            half = one ^ two
            columns[place] = [half ^ three]
            self._carry(columns, place + 1, (one & two) | (half & three))

    def _carry(self, columns: list[list[np.ndarray]], place: int, bits: np.ndarray) -> None:
        if place == len(columns):
            columns.append([])
        self._add(columns, place, bits)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, vector id, score) of each query's ``k`` best rows but its own."""
        valid = self._bitmap(np.ones(len(self.ids), dtype=np.uint8))
        even = np.repeat(valid[None, :], len(queries), axis=0)
        for row, own in enumerate(query_ids):
            for at in range(np.searchsorted(self.ids, own), np.searchsorted(self.ids, own, side="right")):
                even[row, at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        sure = np.zeros_like(even)
        for bits in reversed(self.scores(queries)):
            high = even & bits
            fits = np.bitwise_count(sure | high).sum(axis=1) <= k
            sure = np.where(fits[:, None], sure | high, sure)
            even = np.where(fits[:, None], even & ~bits, high)
        rows, places = [], []
        for row in range(len(queries)):
            found = self._rows(sure[row])
            places.append(np.concatenate([found, self._rows(even[row])[:k - len(found)]]))
            rows.append(np.full(len(places[-1]), row))
        rows, places = np.concatenate(rows), np.concatenate(places)
        return rows, self.ids[places], _inner_products(queries[rows], self.vectors[places])

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _inner_products(ones: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of each pair of rows; an error if one does not fit in 64 bits.

    Sums that wrap around on the way still end right, so only the result must fit.
    """
    reach = (np.abs(ones.astype(np.float64)) * np.abs(others.astype(np.float64))).sum(axis=1)
    for row in np.flatnonzero(reach >= 2.0 ** 62):
        score = sum(a * b for a, b in zip(ones[row].tolist(), others[row].tolist()))
        if not -(1 << 63) <= score < 1 << 63:
            raise OverflowError(f"an inner product of {score} does not fit in 64 bits")
    return (ones * others).sum(axis=1)


def _by_length(batches: list[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, vectors) of the rows of each vector length."""
    table = pa.Table.from_batches(batches)
    ids, vectors = table.column(0).to_numpy(), table.column(1).combine_chunks()
    lengths = pa.compute.list_value_length(vectors).to_numpy()
    flat, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield ids[rows], flat[(ends[rows] - length)[:, None] + np.arange(length)]


def top_k_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query: query_id, rank from 1, vec_id and score of the ``k`` highest inner products.

    Both inputs hold vec_id long and vector array<long>. Ties go to the smaller
    vec_id, and a query is not compared with rows of its own id. Rows with a null id,
    a null or empty vector or a null component take no part. Vectors of different
    lengths are not compared. Repeated vectors all count. A score among the best that
    does not fit in 64 bits is an error.
    """
    spark = vectors.sparkSession
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    vectors, queries = (df.where(F.col("vec_id").isNotNull() & whole & (F.size("vector") > 0))
                        .select("vec_id", F.col("vector").cast("array<long>").alias("vector")) for df in (vectors, queries))
    rounds = max(1, -(-queries.count() // QUERIES_PER_ROUND))
    root = Scratch(spark, "top-k").root
    for turn in range(rounds):
        block = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).distinct().toArrow()
        asked = spark.sparkContext.broadcast(list(_by_length(block.to_batches())) if len(block) else [])

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += len(batch)
                if size >= BLOCK_ROWS:
                    yield from answers(held)
                    held, size = [], 0
            if size:
                yield from answers(held)

        def answers(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, rows in _by_length(held):
                for query_ids, wanted in asked.value:
                    if wanted.shape[1] != rows.shape[1]:
                        continue
                    sliced = SlicedBlock(ids, rows)
                    for start in range(0, len(query_ids), QUERIES_AT_ONCE):
                        part = query_ids[start:start + QUERIES_AT_ONCE]
                        row, vec_id, score = sliced.top(part, wanted[start:start + QUERIES_AT_ONCE], k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(part[row]), pa.array(vec_id), pa.array(score)], ["query_id", "vec_id", "score"])

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found = vectors.mapInArrow(search, "query_id long, vec_id long, score long").withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(f"{root}/found")
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(f"{root}/found")


def whole_steps(vector: str) -> Column:
    """The components in steps of 1/256, null where not finite; an error where 64 bits cannot hold them."""
    def steps(x: Column) -> Column:
        size = F.abs(x.cast("double"))  # NaN is larger than infinity
        return F.when(size < 2.0 ** 55, F.floor(x.cast("double") * 256)).when(
            size < float("inf"), F.raise_error(F.lit("a vector component is too large for 64 bits")).cast("long"))

    return F.transform(vector, steps)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, in steps of 1/256."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_steps("embedding").alias("vector"))
    return top_k_inner_products(rows, rows.where("vec_id % 50 = 0"), 5)
