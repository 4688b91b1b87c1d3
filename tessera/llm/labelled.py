"""Bounded samples of labelled texts, and folds by document id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold number per document, from the CRC of its id as text."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(text, label) of at most ``per_class`` texts of each class, 0 and 1, picked by a hash of their id.

    ``labels`` holds doc_id and ``label``; rows with a null in either are left
    out, and so are ids that ``docs`` lacks, before any are picked. The picked ids are few, so they are broadcast to one scan of ``docs``.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    picked = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              for value in (0, 1)]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "label")
