"""Near-duplicate texts by the exact Jaccard similarity of their word n-grams.

Two texts link when their shingle sets are at least ``percent`` per cent alike.
Every text gets the smallest id it can reach by links. The join never compares
all pairs:

1. Texts with equal sets collapse into one.
2. A set is split by hash into more parts than two linked sets have differences,
   so that linked sets have whole parts in common. A part holds several shingles,
   which unrelated texts hardly ever share, however many texts there are.
3. Parts are ordered, rare and large ones first. Only the first few of each set
   are needed to meet every set it links with.
4. One text per part, its centre, is compared with the others that hold the part.
   That is linear, and joins nearly all of a large family of copies at once. The
   centre is the most typical holder, so that others share little that it lacks.
5. A text that does not link with the centre can link with another holder only if
   both have enough shingles that the centre lacks, or if the other one is smaller
   than the centre. Such pairs meet at the rarest of these shingles and are compared
   too, unless they are connected already or small sketches of both show that they
   differ too much.

The order of parts and shingles only decides how much work is saved. It comes from counts over
all texts; any order gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import Scratch, small_arrow_batches
from tessera.llm.word_hashing import HASH_BITS, block_shingles, block_words, long_lists, mix, text_blocks
from tessera.tables import read_table

# Less alike sets differ in too many places for parts of several shingles; there each shingle is a part.
SPLIT_FROM = 75
# Shingles whose counts are broadcast to tell common parts: 16 bytes each, 8 MB.
COUNTED_SHINGLES = 1 << 19
# A task reports the shingles that it meets this often among so many.
REPORT_FROM = 4
REPORT_AMONG = 2_000_000
# Bits of a broadcast filter, 16 MB. Filters spare shuffles; the joins behind them decide, so
# one that fills up with more keys lets more rows through and changes no result.
FILTER_BITS = 1 << 27
# Longs in the sketch that tells how much two texts differ at least.
SKETCH_LONGS = 32


def _batch_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingles per row, all hashes row by row) of one Arrow column."""
    counts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for _, offsets, data in text_blocks(texts):
        rows, found = block_shingles(block_words(offsets, data), width)
        counts.append(np.bincount(rows, minlength=len(offsets) - 1))
        hashes.append(found)
    return np.concatenate(counts), np.concatenate(hashes)


def _frequent_shingles(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes in order, number of texts) of the most frequent shingles."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            found, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= REPORT_FROM
            return pa.RecordBatch.from_arrays(
                [pa.array(found[often].astype(np.int64)), pa.array(times[often])], ["shingle", "times"])

        for batch in batches:
            held.append(_batch_shingles(batch.column(0), width)[1])
            size += len(held[-1])
            if size >= REPORT_AMONG:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    counts = texts.mapInArrow(report, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "shingle").limit(COUNTED_SHINGLES).toArrow().sort_by("shingle")
    return top.column(0).to_numpy().astype(np.uint64), top.column(1).to_numpy()


def _part_bits(differences: np.ndarray) -> np.ndarray:
    """Sets with so many differences at most are split into 2 ** bits parts, at least 1.5 for each difference and one more."""
    return np.maximum(np.ceil(np.log2(1.5 * (differences + 1))), 4).astype(np.int64)


def _first_parts(hashes: np.ndarray, counts: np.ndarray, often: np.ndarray, bits: np.ndarray,
                 wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(rows, keys) of the first ``wanted`` parts of each row's set; ``hashes`` ascend within a row.

    Parts of rare shingles come first, then large ones, and empty ones last.
    """
    rows = np.repeat(np.arange(len(counts)), counts)
    cells = hashes >> (HASH_BITS - bits[rows]).astype(np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (cells[1:] != cells[:-1])))[:len(rows)])
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, cells = rows[starts], cells[starts]
    keys = np.add.reduceat(mix(hashes + np.uint64(1 << HASH_BITS)), starts) + bits[rows].astype(np.uint64)
    sizes = np.minimum(np.diff(starts, append=len(hashes)), (1 << 16) - 1)
    common = np.minimum(np.minimum.reduceat(often, starts), np.uint64((1 << 24) - 1)).astype(np.int64)
    order = np.argsort((rows << 40) | (common << 16) | ((1 << 16) - 1 - sizes), kind="stable")
    filled = np.bincount(rows, minlength=len(counts))
    firsts = np.cumsum(filled) - filled
    first = order[np.arange(len(rows)) - firsts[rows] < wanted[rows]]
    found_rows, found = [rows[first]], [keys[first]]
    for row in np.flatnonzero(filled < wanted):
        empty = np.setdiff1d(np.arange(1 << bits[row]), cells[firsts[row]:firsts[row] + filled[row]].astype(np.int64))
        empty = empty[:wanted[row] - filled[row]]
        found_rows.append(np.full(len(empty), row))
        found.append((empty.astype(np.uint64) << np.uint64(8)) + np.uint64(bits[row]))
    keys = mix(np.concatenate(found)) >> np.uint64(64 - HASH_BITS)
    return np.concatenate(found_rows), keys.astype(np.int64)


def _meeting_parts(hashes: np.ndarray, counts: np.ndarray, often: np.ndarray, percent: int) -> pa.Array:
    """Per row, keys of parts of its set: two different sets that link have one in common."""
    if percent < SPLIT_FROM:
        wanted = np.where(counts > 0, counts - -(-counts * percent // 100) + 1, 0)
        rows, keys = _first_parts(hashes, counts, often, np.full(len(counts), HASH_BITS), wanted)
    else:
        # A linked set may be larger and split more finely, by one bit at most. Then both splits are needed.
        differences = counts * (100 - percent) // percent
        wanted = np.where(differences > 0, differences + 1, 0)
        bits = _part_bits(differences)
        finer = _part_bits(counts * 100 // percent * (100 - percent) // percent)
        rows, keys = _first_parts(hashes, counts, often, bits, wanted)
        again = finer > bits
        held = np.repeat(again, counts)
        more_rows, more_keys = _first_parts(hashes[held], counts[again], often[held], finer[again], wanted[again])
        rows, keys = np.concatenate((rows, np.flatnonzero(again)[more_rows])), np.concatenate((keys, more_keys))
    return long_lists(keys[np.argsort(rows, kind="stable")], np.bincount(rows, minlength=len(counts)))


def _times(hashes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """In how many texts each shingle is, or 0 if it is not frequent."""
    known, times = frequent
    if not len(known):
        return np.zeros(len(hashes), dtype=np.uint64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, times[at], 0).astype(np.uint64)


def _split_texts(docs: DataFrame, width: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per text: id, n_shingles, a key of its whole set, and the keys of the parts where it meets others."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes = _batch_shingles(batch.column(1), width)
            times = _times(hashes, frequent.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(_row_sums(hashes, counts)), pa.array(_unusual(times, counts)),
                 _meeting_parts(hashes, counts, times, percent)],
                ["doc_id", "n_shingles", "set_key", "unusual", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        split, "doc_id long, n_shingles long, set_key long, unusual long, parts array<long>")


def _unusual(times: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row, how many shingles are at least twice as frequent or rare as its middle one: few in the typical text of a family."""
    rows = np.repeat(np.arange(len(counts)), counts)
    times = np.minimum(times, np.uint64((1 << 40) - 1)).astype(np.int64)
    middle = np.zeros(len(counts), dtype=np.int64)
    middle[counts > 0] = np.sort((rows << 40) | times)[(np.cumsum(counts) - counts + counts // 2)[counts > 0]] & ((1 << 40) - 1)
    middle = middle[rows]
    return np.bincount(rows[(times > 2 * middle) | (2 * times < middle)], minlength=len(counts))


def _row_sums(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """An order-free 64-bit key of each row's hashes."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1 << HASH_BITS)))))
    ends = np.cumsum(counts)
    return (sums[ends] - sums[ends - counts]).view(np.int64)


def _slot(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS)) + 1  # the bitmap functions count from 1


def _filter(slots: DataFrame) -> Broadcast[np.ndarray]:
    """A bitmap of the values in the column ``slot``; its size is fixed."""
    chunks = slots.groupBy(F.bitmap_bucket_number("slot").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), dtype=np.uint8)
    for row in chunks.toLocalIterator():
        bitmap[row.chunk - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return slots.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def _marked(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a filter holds each of the places, counted from 0."""
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 > 0


def _may_hold(wanted: Broadcast[np.ndarray], slot: Column) -> Column:
    """Whether a filter may hold the value that :func:`_slot` gave this slot; false is certain."""
    @F.arrow_udf("boolean")
    def may_hold(slots: pa.Array) -> pa.Array:
        return pa.array(_marked(wanted.value, slots.to_numpy() - 1))

    return may_hold(slot)


def rows_without(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """The rows whose ``name`` (never null) is not among ``ids``. Only rows that may be among them are shuffled."""
    wanted = _filter(ids.select(_slot(F.col(name)).alias("slot")))
    marked = rows.withColumn("__among", _may_hold(wanted, _slot(F.col(name))))
    return marked.where("not __among").union(marked.where("__among").join(ids, name, "left_anti").select(marked.columns)).drop("__among")


def _distinct_sets(texts: DataFrame) -> DataFrame:
    """One row per set: node, the smallest doc_id, n_shingles, unusual and parts.

    Most texts have no copy. They are told by a filter of the repeated sets, and
    their parts are not shuffled."""
    key = ["set_key", "n_shingles"]
    slot = _slot(*key)
    wanted = _filter(texts.groupBy(*key).count().where("count > 1").select(slot.alias("slot")))
    texts = texts.withColumn("repeated", _may_hold(wanted, slot))
    together = texts.where("repeated").groupBy(*key).agg(
        F.min("doc_id").alias("node"), F.any_value("unusual").alias("unusual"), F.any_value("parts").alias("parts"))
    alone = texts.where("not repeated").select(F.col("doc_id").alias("node"), "n_shingles", "unusual", "parts")
    return together.select("node", "n_shingles", "unusual", "parts").union(alone)


def _shared_parts(sets: DataFrame, scratch: Scratch) -> DataFrame:
    """(part, node, n_shingles, unusual) for the parts that several sets hold."""
    shared = sets.select(F.explode("parts").alias("part")).groupBy("part").count()
    shared = scratch.store(shared.where("count > 1").select("part"), "shared")
    wanted = _filter(shared.select((F.col("part").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1).alias("slot")))

    def maybe_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, parts = pc.list_value_length(batch.column(3)).to_numpy(), batch.column(3).flatten().to_numpy()
            keep = np.flatnonzero(_marked(wanted.value, parts & (FILTER_BITS - 1)))
            rows = pa.array(np.repeat(np.arange(len(counts)), counts)[keep])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[keep]), *(batch.column(place).take(rows) for place in range(3))],
                ["part", "node", "n_shingles", "unusual"])

    entries = sets.select("node", "n_shingles", "unusual", "parts").mapInArrow(
        maybe_shared, "part long, node long, n_shingles long, unusual long")
    entries = scratch.store(entries.join(shared, "part"), "entries")
    wanted.unpersist()
    return entries


def _sketches(hashes: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Per row, bits that tell whether an odd number of its shingles falls on them: each shingle that only one of two texts has flips one bit."""
    longs = np.zeros(len(counts) * SKETCH_LONGS, dtype=np.uint64)
    at = np.repeat(np.arange(len(counts)), counts) * SKETCH_LONGS + ((hashes >> np.uint64(6)) % np.uint64(SKETCH_LONGS)).astype(np.int64)
    np.bitwise_xor.at(longs, at, np.uint64(1) << (hashes & np.uint64(63)))
    return long_lists(longs.view(np.int64), np.full(len(counts), SKETCH_LONGS))


def _paired_sets(pairs: DataFrame, docs: DataFrame, width: int, frequent: Broadcast, scratch: Scratch) -> DataFrame:
    """(id, size, sketch, shingles) of the texts in ``pairs``, and perhaps of a few more; rare shingles come first."""
    wanted = _filter(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_slot("id").alias("slot")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = _marked(wanted.value, batch.column(1).to_numpy() - 1)
            if keep.any():
                batch = batch.filter(pa.array(keep))
                counts, hashes = _batch_shingles(batch.column(2), width)
                times = np.minimum(_times(hashes, frequent.value), np.uint64((1 << 40) - 1)).astype(np.int64)
                order = np.argsort((np.repeat(np.arange(len(counts)), counts) << 40) | times, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts), _sketches(hashes, counts), long_lists(hashes[order], counts)],
                    ["id", "size", "sketch", "shingles"])

    held = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), _slot("doc_id").alias("slot"), "text")
    held = scratch.store(held.mapInArrow(sets, "id long, size long, sketch array<long>, shingles array<long>"), "shingles")
    wanted.unpersist()
    return held


def _compared(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of text ids with both set sizes, the shingles of b that a lacks, rare first, how many are common, and whether they link."""
    held = held.select("id", "shingles")
    both = pairs.join(held.toDF("a", "one"), "a").join(held.toDF("b", "other"), "b").select(
        "a", "b", F.size("one").alias("size_a"), F.size("other").alias("size_b"), F.array_except("other", "one").alias("rest"))
    both = both.withColumn("common", F.col("size_b") - F.size("rest"))
    return both.withColumn("linked", F.col("common") * 100 >= (F.col("size_a") + F.col("size_b") - F.col("common")) * percent)


def _near_enough(pairs: DataFrame, held: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can link by their sketches. Every pair that links is among them."""
    held = held.select("id", "size", "sketch")
    both = pairs.join(held.toDF("a", "size_a", "one"), "a").join(held.toDF("b", "size_b", "other"), "b")
    flipped = F.zip_with("one", "other", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differences = F.aggregate(flipped, F.lit(0), lambda total, bits: total + bits)
    sizes = F.col("size_a") + F.col("size_b")
    return both.where((sizes - differences) * 100 >= (sizes + differences) * percent).select("a", "b").distinct()


def ngram_jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id long, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    Empty and null texts have no shingles and link with nothing. Rows with a null
    doc_id are returned; they take part only as copies of other texts, so their
    component is null unless an identical set has an id. Repeated rows are each
    returned. Other columns are ignored.
    """
    spark = docs.sparkSession
    small_arrow_batches(spark)
    docs = docs.select("doc_id", "text")
    with Scratch(spark, "ngram-join") as scratch:
        frequent = spark.sparkContext.broadcast(_frequent_shingles(docs.select("text"), width))
        texts = scratch.store(_split_texts(docs, width, percent, frequent), "texts")
        held = texts.where("n_shingles > 0 and doc_id is not null")
        entries = _shared_parts(scratch.store(_distinct_sets(held), "sets"), scratch)

        pairs = scratch.store(_central_pairs(entries, percent).distinct(), "pairs")
        sets = _paired_sets(pairs, docs, width, frequent, scratch)
        central = _compared(pairs, sets, percent)
        central = scratch.store(central.withColumn("rest", _first_of_rest(percent)), "central")
        found = scratch.store(connected_components(central.where("linked").select("a", "b"), scratch), "components")
        left = _open_pairs(central, found, percent, scratch).distinct()
        left = scratch.store(_near_enough(left, sets, percent), "pairs")
        sets = _paired_sets(left, docs, width, frequent, scratch)
        more = scratch.store(_compared(left, sets, percent).where("linked").select("a", "b"), "linked")
        if not more.isEmpty():
            found = connected_components(found.toDF("a", "b").union(more), scratch)

        copies = held.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"))
        component = copies.join(found, "node", "left").select(
            "set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
        result = texts.select("doc_id", "n_shingles", "set_key").join(component, ["set_key", "n_shingles"], "left")
        return scratch.keep(result.select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")), "result")


def _central_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Per part and size class, its centre (a) with each other node (b). Any two sizes near enough for a link share a class."""
    size = F.floor(F.log("n_shingles") / -F.log(F.lit(percent / 100 - 1e-9)))
    sized = entries.withColumn("size", F.explode(F.array(size, size + 1)))
    centre = sized.groupBy("part", "size").agg(F.min(F.struct("unusual", -F.col("n_shingles"), "node")).alias("centre"), F.count("*").alias("holders"))
    centre = centre.where("holders > 1").select("part", "size", F.col("centre.node").alias("a"))
    return sized.join(centre, ["part", "size"]).where("node <> a").select("a", F.col("node").alias("b"))


def _first_of_rest(percent: int) -> Column:
    """The shingles of b outside its centre a that are enough to meet every set that links with b and shares any of them."""
    needed = F.greatest(F.lit(1), F.ceil(F.col("size_b") * percent / 100) - F.col("common"))
    return F.slice("rest", F.lit(1), F.greatest(F.lit(0), F.size("rest") - needed + 1).cast("int"))


def _open_pairs(central: DataFrame, found: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of texts with the same centre that may link and are not connected yet.

    Texts x and y have at most min(common_x, common_y) common shingles inside the
    centre, so a link needs some outside, the more the larger both are. The rarest
    shingle that they share outside has that many behind it. Each shingle of a text
    can therefore be the rarest shared one only with texts up to a certain size,
    ``largest``. Texts that can link without any meet under the shingle -1; if
    neither is smaller than the centre, both link with it.
    """
    alone = (F.col("size_b") < F.col("size_a")) | ~F.col("linked")
    nodes = central.join(found.toDF("b", "component"), "b", "left").select(
        F.col("a").alias("centre"), F.col("b").alias("node"), F.col("size_b").cast("long").alias("size"), "common",
        F.coalesce("component", "b").alias("component"),
        F.when(alone, F.array_append("rest", F.lit(-1).cast("long"))).otherwise(F.col("rest")).alias("rest"))
    split = nodes.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    nodes = nodes.join(split.where("low < high").select("centre"), "centre")
    nodes = nodes.select("centre", "node", "size", "common", "component", F.posexplode("rest").alias("place", "shingle"))
    shared = F.when(F.col("shingle") < 0, F.col("common")).otherwise(F.col("size") - F.col("place"))
    nodes = nodes.withColumn("largest", F.floor(shared * (100 + percent) / percent) - F.col("size"))
    nodes = nodes.where(F.col("largest") * 100 >= F.col("size") * percent).drop("common", "place")
    key = ["centre", "shingle"]
    shares = nodes.groupBy(*key, "component").agg(F.count("*").alias("count"), F.min("size").alias("smallest"))
    main = shares.groupBy(*key).agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"),
        F.min("smallest").alias("smallest"))
    open_nodes = nodes.join(main.where("components > 1").drop("components"), key).where("largest >= smallest")
    open_nodes = scratch.store(open_nodes.drop("smallest"), "open")
    x, y = open_nodes.where("component <> main").alias("x"), open_nodes.alias("y")
    pairs = x.join(y, key).where(
        (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
        & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent)
        & (F.col("x.size") <= F.col("y.largest")) & (F.col("y.size") <= F.col("x.largest")))
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of ``documents``: 3-word shingles, 90 per cent alike."""
    return ngram_jaccard_components(read_table(spark, tables_dir, "documents"), width=3, percent=90)
