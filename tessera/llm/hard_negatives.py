"""Hard negatives for contrastive training, found exactly through an inverted multi-index.

For an anchor and a positive (a near row of the same label), hard negatives are the
nearest rows of other labels whose score lies in a window below the positive's score.

Each half of a vector has its own small codebook, and the pair of nearest codewords is
the vector's cell. For an anchor, the score of any vector in a cell is at most the sum
of two half bounds: the half's product with its codeword, plus the codeword's radius
times the length of the anchor's half. A heap over the two sorted lists of half bounds
visits cells from the highest sum downward. The search of a window ends once no cell
left can reach it or improve it, so codebooks decide the work and never the result.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.bit_sliced import whole_steps
from tessera.llm.storage import Scratch
from tessera.tables import read_table

CODEWORDS = 32            # per half
SAMPLE_ROWS = 8192        # rows that the codebooks are fitted on
BLOCK_ROWS = 16_384       # rows searched together
ANCHORS_PER_ROUND = 8192  # broadcast at once
WAVE_ROWS = 256           # rows scored together, at least, unless the search ends

Codebooks = dict[int, tuple[np.ndarray, np.ndarray]]  # vector length: codewords of either half


def _codewords(points: np.ndarray, rounds: int = 12) -> np.ndarray:
    """At most ``CODEWORDS`` centres of the rows, by Lloyd's method from spread-out rows."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.linspace(0, len(distinct) - 1, min(CODEWORDS, len(distinct))).astype(int)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle].astype(np.float64), vectors[:, middle:].astype(np.float64)


def _by_length(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors) for each vector length of the column ``vector``."""
    vectors = table.column("vector").combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    flat, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[(ends[rows] - length)[:, None] + np.arange(length)]


def fit_codebooks(rows: DataFrame) -> Codebooks:
    """Codebooks for every vector length among at most ``SAMPLE_ROWS`` rows, picked by a hash of their id."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    return {vectors.shape[1]: tuple(map(_codewords, _halves(vectors))) for _, vectors in _by_length(sample)} if len(sample) else {}


@dataclass
class Goal:
    """The best rows still wanted with scores from ``low`` to ``high``; ``found`` holds (-score, vec_id)."""

    low: float
    high: float
    count: int
    found: list[tuple[int, int]]

    def least(self) -> float:
        """A row must score at least this to matter."""
        return max(self.low, -self.found[-1][0]) if len(self.found) == self.count else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = np.flatnonzero((scores >= self.least()) & (scores <= self.high))
        if len(fits):
            best = fits[np.lexsort((ids[fits], -scores[fits]))[:self.count]]
            self.found = sorted(self.found + list(zip((-scores[best]).tolist(), ids[best].tolist())))[:self.count]


class CellBlock:
    """Some vectors of one length, in order of their cells."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: Codebooks):
        halves = _halves(vectors)
        books = codebooks.get(vectors.shape[1]) or tuple(np.zeros((1, half.shape[1])) for half in halves)
        codes = [_nearest(half, book) for half, book in zip(halves, books)]
        order = np.lexsort((codes[1], codes[0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order].astype(np.int64)
        self.books, self.radii, used = [], [], []
        for half, book, code in zip(halves, books, codes):
            held, code = np.unique(code, return_inverse=True)
            radii = np.zeros(len(held))
            np.maximum.at(radii, code, np.linalg.norm(half - book[held[code]], axis=1))
            self.books.append(book[held])
            self.radii.append(radii)
            used.append(code[order])
        cells = used[0] * len(self.books[1]) + used[1]
        starts = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
        self.cells = {divmod(cell, len(self.books[1])): (start, end) for cell, start, end in zip(
            cells[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(cells)])}
        self.longest = float(np.sqrt(sum((half ** 2).sum(axis=1) for half in halves)).max())

    def cells_downward(self, anchor: np.ndarray) -> Iterator[tuple[float, float, int, int]]:
        """(highest possible score, lowest possible score, first row, end) of each cell, highest first."""
        middle = len(anchor) // 2
        upper, lower, order = [], [], []
        for half, book, radii in zip((anchor[:middle], anchor[middle:]), self.books, self.radii):
            centre, reach = book @ half, radii * np.linalg.norm(half)
            order.append(np.argsort(-(centre + reach)).tolist())
            upper.append((centre + reach).tolist())
            lower.append((centre - reach).tolist())
        (one, other), (up, up2), (low, low2) = order, upper, lower
        heap, seen, left = [(-up[one[0]] - up2[other[0]], 0, 0)], {(0, 0)}, len(self.cells)
        while heap and left:
            bound, i, j = heapq.heappop(heap)
            if (rows := self.cells.get((one[i], other[j]))) is not None:
                left -= 1
                yield -bound, low[one[i]] + low2[other[j]], *rows
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(one) and b < len(other) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-up[one[a]] - up2[other[b]], a, b))

    def search(self, anchor_id: int, label: int, anchor: np.ndarray, goals: list[Goal], same_label: bool) -> None:
        """Fill the goals from the rows that share, or do not share, the anchor's label."""
        exact = anchor.astype(np.float64)
        slack = 1e-9 * self.longest * float(np.linalg.norm(exact))  # of the rounding of bounds
        if self.longest * np.linalg.norm(exact) >= 2.0 ** 62:
            raise OverflowError("inner products of these vectors may not fit in 64 bits")
        highest = max(goal.high for goal in goals)
        wave, size = [], 0

        def score():
            rows = np.concatenate([np.arange(start, end) for start, end in wave])
            rows = rows[((self.labels[rows] == label) == same_label) & (self.ids[rows] != anchor_id)]
            scores = self.vectors[rows] @ anchor
            for goal in goals:
                goal.add(scores, self.ids[rows])

        least = min(goal.least() for goal in goals)
        for bound, lowest, start, end in self.cells_downward(exact):
            if bound + slack < least:
                break
            if lowest - slack > highest:
                continue
            wave.append((start, end))
            size += end - start
            if size >= WAVE_ROWS:
                score()
                wave, size = [], 0
                least = min(goal.least() for goal in goals)
        if wave:
            score()


def _search(index: DataFrame, anchors: DataFrame, codebooks: Codebooks, count: int, same_label: bool, folder: str) -> DataFrame:
    """Per anchor (vec_id, label, vector, windows) and window: the ``count`` best rows as window, vec_id and score.

    A window is (key, low, high). Anchors are broadcast in rounds of bounded size,
    each of which passes over the whole index.
    """
    spark = index.sparkSession
    rounds = max(1, -(-anchors.count() // ANCHORS_PER_ROUND))
    schema = "anchor_id long, window long, vec_id long, score long"
    for turn in range(rounds):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).toArrow()
        asked = defaultdict(list)
        for rows, vectors in _by_length(part) if len(part) else ():
            kept = part.take(rows)
            asked[vectors.shape[1]] = list(zip(kept["vec_id"].to_pylist(), kept["label"].to_pylist(), vectors.astype(np.int64),
                                               kept["windows"].to_pylist()))
        shared = spark.sparkContext.broadcast((dict(asked), codebooks))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                held.append(batch)
                size += len(batch)
                if size >= BLOCK_ROWS:
                    yield from answers(pa.Table.from_batches(held))
                    held, size = [], 0
            if size:
                yield from answers(pa.Table.from_batches(held))

        def answers(table: pa.Table) -> Iterator[pa.RecordBatch]:
            anchors, books = shared.value
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            for rows, vectors in _by_length(table):
                if vectors.shape[1] not in anchors:
                    continue
                block, found = CellBlock(ids[rows], labels[rows], vectors, books), []
                for anchor_id, label, anchor, windows in anchors[vectors.shape[1]]:
                    goals = [Goal(w["low"], w["high"], count, []) for w in windows]
                    block.search(anchor_id, label, anchor, goals, same_label)
                    found += [(anchor_id, w["key"], vec_id, -score) for w, goal in zip(windows, goals)
                              for score, vec_id in goal.found]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["anchor_id", "window", "vec_id", "score"])

        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        index.select("vec_id", "label", "vector").mapInArrow(search, schema).withColumn(
            "rank", F.row_number().over(best)).where(F.col("rank") <= count).write.mode("append").parquet(folder)
    return spark.read.schema(f"{schema}, rank int").parquet(folder)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """Per anchor and positive, the best negatives whose score is ``low`` to ``high`` per cent of the positive's.

    Both inputs hold vec_id long, label and vector array<long>; other columns are
    ignored. An anchor's positives are the ``positives`` best other rows of its label;
    its negatives are rows of other labels. Scores are inner products; ties go to the
    smaller vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. A positive without negatives has no row.

    Rows with a null id, label or component, or a null or empty vector, take no part.
    Vectors of different lengths are not compared. Of anchors that repeat an id, the
    one with the smallest label and vector is used; repeated rows are each found.
    Vectors whose inner products may not fit in 64 bits are an error.
    """
    spark = rows.sparkSession
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False)) & (F.size("vector") > 0)
    rows, anchors = (df.where(whole & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        "vec_id", F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))
        for df in (rows, anchors))
    anchors = anchors.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    with Scratch(spark, "hard-negatives") as scratch:
        codebooks = fit_codebooks(rows)
        index = scratch.store(_in_cell_order(rows, codebooks), "index")
        everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
        near = _search(index, anchors.withColumn("windows", everything), codebooks, positives, True, f"{scratch.root}/positives")
        near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

        # The least score at or above a share of the positive's, and the largest at or below the other.
        bottom = -F.floor(-F.col("positive_score").cast("decimal(20,0)") * low / 100).cast("long")
        top = F.floor(F.col("positive_score").cast("decimal(20,0)") * high / 100).cast("long")
        windows = near.select("anchor_id", F.col("positive_score").alias("key"), bottom.alias("low"), top.alias("high"))
        windows = windows.where("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.collect_set(F.struct("key", "low", "high")).alias("windows"))
        far = _search(index, anchors.join(windows, "vec_id"), codebooks, negatives, False, f"{scratch.root}/negatives")
    far = far.select("anchor_id", F.col("window").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"),
                     F.col("score").alias("negative_score"))
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _in_cell_order(rows: DataFrame, codebooks: Codebooks) -> DataFrame:
    """The rows in ranges of neighbouring cells, so that a task's rows have few cells and small radii."""
    shared = rows.sparkSession.sparkContext.broadcast(codebooks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.zeros(len(batch), np.int64)
            for held, vectors in _by_length(pa.Table.from_batches([batch])) if len(batch) else ():
                if (books := shared.value.get(vectors.shape[1])) is not None:
                    one, other = (_nearest(half, book) for half, book in zip(_halves(vectors), books))
                    cells[held] = one * CODEWORDS + other
            yield batch.append_column("cell", pa.array(cells))

    placed = rows.mapInArrow(place, "vec_id long, label long, vector array<long>, cell long")
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // BLOCK_ROWS))
    return placed.repartitionByRange(parts, "cell", "vec_id").sortWithinPartitions("cell", "vec_id")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in steps of 1/256; every seventh row has the next label instead."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", label.alias("label"), whole_steps("embedding").alias("vector"))
    return mine_hard_negatives(rows, rows.where("vec_id % 50 = 0"))
