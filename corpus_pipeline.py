"""A training corpus from raw documents: filter, remove near duplicates, mix, encode.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage before
kept, and returns a DataFrame. ``tables_dir`` holds the label table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import mixing, ngram_join, quality, sentence_pieces, toxicity
from tessera.llm.storage import Scratch
from tessera.session import ensure_checkpoint_dir
from tessera.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the neighbour vote accepts."""
    model = quality.fit_neighbour_vote(docs, read_table(spark, tables_dir, "labels"))
    return quality.with_quality(docs, model).where(F.col("score") >= quality.ACCEPTED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not flag."""
    lexicon = toxicity.fit_toxic_lexicon(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.with_toxicity(docs, lexicon).where(F.col("score") < toxicity.FLAGGED).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every near-duplicate group: that with the smallest id, or any if none has an id.

    Ids may be missing or repeated, so rows are numbered, and stored to keep their numbers.
    """
    scratch = Scratch(spark, "one-of-each")
    rows = scratch.keep(docs.withColumn("__row", F.monotonically_increasing_id()), "rows")
    groups = ngram_join.ngram_jaccard_components(rows.select(F.col("__row").alias("doc_id"), "text"), width=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")
    firsts = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(order).alias("first"))
    others = scratch.keep(groups.select("__row").join(firsts.select("first.__row"), "__row", "left_anti"), "others")
    return ngram_join.rows_without(rows, others, "__row").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once; those of small sources up to twice."""
    return mixing.mix_sources(docs).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' piece ids, ready for training."""
    encoded = sentence_pieces.with_piece_ids(docs, sentence_pieces.read_model())
    return encoded.select("doc_id", "source", "lang", F.size("piece_ids").alias("n_pieces"), "piece_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for place, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, tables_dir)
        kept.write.parquet(f"{folder}/{place}")
        docs = spark.read.schema(kept.schema).parquet(f"{folder}/{place}")
    return docs
