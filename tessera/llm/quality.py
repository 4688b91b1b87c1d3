"""Text quality by a vote of the most similar labelled texts.

Every text becomes a vector in a latent semantic space: counts of its terms,
weighted by how rare each term is, projected on the main directions of the
labelled texts. Terms describe form rather than topic, so that they carry over
between languages: runs of three character classes, and how often words and word
sequences repeat. A text's score is the share of good texts among its nearest
labelled neighbours, weighted by cosine similarity. The products with all labelled
vectors are exact and computed in blocks.

The labelled vectors are broadcast. Their number is bounded by ``per_class``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.labelled import fold, labelled_sample
from tessera.llm.storage import small_arrow_batches
from tessera.llm.word_hashing import block_shingles, block_words, text_blocks
from tessera.tables import read_table

LABELLED_PER_CLASS = 2000
DIMENSIONS = 24
NEIGHBOURS = 15
ACCEPTED = 0.7


def _character_classes() -> np.ndarray:
    """Space, line break, lower case, upper case, digit, sentence mark, other mark, beyond ASCII."""
    table = np.full(256, 6, dtype=np.int64)
    table[[9, 11, 12, 32]] = 0
    table[[10, 13]] = 1
    table[97:123], table[65:91], table[48:58], table[128:] = 2, 3, 4, 7
    table[[ord(c) for c in ".,;:'\"-()?!"]] = 5
    return table


_CLASSES = _character_classes()
_RUNS = 8 ** 3
TERMS = _RUNS + 3


def text_terms(texts: pa.Array) -> np.ndarray:
    """Term frequencies of every text, one row each; all zero for a text of fewer than three bytes."""
    parts = [np.zeros((0, TERMS), dtype=np.float32)]
    for _, offsets, data in text_blocks(texts):
        rows = len(offsets) - 1
        sizes = np.diff(offsets)
        counts = np.zeros((rows, TERMS), dtype=np.float32)
        if len(data) > 2:
            kind = _CLASSES[data]
            runs = kind[:-2] * 64 + kind[1:-1] * 8 + kind[2:]
            whole = np.ones(len(data), dtype=bool)  # the run that starts here ends in the same row
            for left in (1, 2):
                whole[offsets[1:][sizes >= left] - left] = False
            cells = np.repeat(np.arange(rows) * _RUNS, sizes)[:-2] + runs
            counts[:, :_RUNS] = np.bincount(cells[whole[:-2]], minlength=rows * _RUNS).reshape(rows, _RUNS)
        words = block_words(offsets, data)
        again = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
        counts[:, _RUNS] = np.bincount(words.rows[1:][again], minlength=rows)
        for place, width in ((1, 3), (2, 1)):
            distinct = np.bincount(block_shingles(words, width)[0], minlength=rows)
            counts[:, _RUNS + place] = np.maximum(words.counts - width + 1 - distinct, 0)
        scale = np.full(TERMS, 1000.0)
        scale[_RUNS:] = 100.0
        per = np.where(np.arange(TERMS) < _RUNS, sizes[:, None], words.counts[:, None])
        parts.append(np.log1p(counts * scale / np.maximum(per, 1)).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class NeighbourVote:
    """Labelled vectors and how to place a text among them."""

    rarity: np.ndarray      # weight per term
    directions: np.ndarray  # terms x dimensions
    vectors: np.ndarray     # labelled texts x dimensions, of length one
    labels: np.ndarray
    weights: np.ndarray     # undoes the sampling of the classes
    prior: float

    def place(self, terms: np.ndarray) -> np.ndarray:
        weighted = terms * self.rarity
        placed = weighted @ self.directions
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The weighted vote per text; the overall share of good texts where no neighbour is similar."""
        placed = self.place(text_terms(texts))
        scores = np.full(len(placed), self.prior)
        if not len(self.vectors):
            return scores
        nearest = min(NEIGHBOURS, len(self.vectors))
        for start in range(0, len(placed), 512):
            similar = placed[start:start + 512] @ self.vectors.T
            best = np.argpartition(-similar, nearest - 1, axis=1)[:, :nearest]
            weight = np.maximum(np.take_along_axis(similar, best, axis=1), 0) ** 8 * self.weights[best]
            total = weight.sum(axis=1)
            found = total > 1e-9
            scores[start:start + 512][found] = (weight * self.labels[best]).sum(axis=1)[found] / total[found]
        return np.clip(scores, 0.0, 1.0)


def fit_neighbour_vote(docs: DataFrame, labels: DataFrame, label: str = "quality",
                       per_class: int = LABELLED_PER_CLASS) -> NeighbourVote:
    """Learn from at most ``per_class`` labelled texts of each class.

    Without any labelled text every score is 0.5.
    """
    small_arrow_batches(docs.sparkSession)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_terms(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in rows], pa.binary()), batch.column(1)], ["terms", "label"])

    shares = {row.label: row["count"] for row in labels.select(
        F.col(label).cast("int").alias("label")).dropna().groupBy("label").count().collect()}
    found = labelled_sample(docs, labels, label, per_class).mapInArrow(terms, "terms binary, label int").toArrow()
    rows = np.frombuffer(b"".join(found.column(0).to_pylist()), dtype=np.float32).reshape(-1, TERMS)
    truth = found.column(1).to_numpy()
    if not len(rows):
        none = np.zeros(0)
        return NeighbourVote(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32),
                             np.zeros((0, 1), np.float32), none, none, 0.5)
    rarity = (1 + np.log((1 + len(rows)) / (1 + (rows > 0).sum(axis=0)))).astype(np.float32)
    weighted = rows * rarity
    _, directions = np.linalg.eigh(weighted.T.astype(np.float64) @ weighted)
    model = NeighbourVote(rarity, directions[:, ::-1][:, :DIMENSIONS].astype(np.float32), np.zeros((0, 1)), truth,
                          np.array([shares[v] / max((truth == v).sum(), 1) for v in (0, 1) if v in shares]
                                   if len(shares) == 2 else [1.0, 1.0])[truth],
                          shares.get(1, 0) / max(shares.get(0, 0) + shares.get(1, 0), 1))
    model.vectors = model.place(rows)
    return model


def with_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 per row; a column of that name is replaced.

    Null texts count as empty. A text of fewer than three bytes resembles nothing
    and gets the overall share of good texts.
    """
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts).astype(np.float64))

    return docs.withColumn("score", vote(F.coalesce("text", F.lit(""))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents``, learning from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    model = fit_neighbour_vote(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
