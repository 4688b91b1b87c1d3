"""Document fingerprints that follow edit distance: order min-hash.

A text's k-mers, runs of ``K`` words, are numbered by occurrence, so that repeats
count. Each k-mer falls into one of ``BINS`` bins by its hash. Of every bin the
``TUPLE`` k-mers with the smallest hashes are selected, put back into text order,
and hashed together. Two texts agree in a bin only if they hold the same k-mers
there in the same order. Moving text around therefore lowers the likeness, which a
plain min-hash would not notice.

Everything is built-in array expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

K = 3
BINS = 64
TUPLE = 2
# A k-mer is one long: bin, hash and place, highest bits first.
HASH_BITS, PLACE_BITS = 33, 24


def _packed(value: Column, place: Column) -> Column:
    key = F.shiftrightunsigned(value, 64 - HASH_BITS - (BINS - 1).bit_length())
    return F.shiftleft(key, PLACE_BITS).bitwiseOR(F.least(place, F.lit((1 << PLACE_BITS) - 1)).cast("long"))


def _key(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS + HASH_BITS)


def _repeats(sorted_kmers: str, wanted: bool) -> Column:
    """The k-mers that equal the one before them, or all others."""
    kmers = F.col(sorted_kmers)
    return F.filter(kmers, lambda x, i: ((i > 0) & (_key(x) == _key(F.get(kmers, F.greatest(i - 1, F.lit(0)))))) == wanted)


def with_order_minhash(docs: DataFrame, text: str = "text", name: str = "signature") -> DataFrame:
    """``docs`` with the array ``name``: one value per bin that holds k-mers, in bin order.

    Equal texts have equal signatures. A text of fewer than ``K`` words has its whole
    word sequence as its only k-mer; null, empty and blank texts have an empty
    signature. A column called ``name`` is replaced.
    """
    words, first, again, starts, kmers = (f"{name}_{part}" for part in ("words", "first", "again", "starts", "kmers"))
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda word: word != "")
    df = docs.withColumn(words, F.transform(split, lambda word: F.xxhash64(word)))
    hashes = F.col(words)
    runs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (K - 1), F.lit(0))), lambda x, i: _packed(
        F.xxhash64(x, *(F.get(hashes, i + step) for step in range(1, K))), i))
    short = F.when(F.size(hashes) > 0, F.array(_packed(F.xxhash64(hashes), F.lit(0)))).otherwise(
        F.array().cast("array<long>"))
    df = df.withColumn(first, F.sort_array(F.when(F.size(hashes) >= K, runs).otherwise(short)))

    # Number the repeats: find where each run of equal k-mers starts by a doubling maximum.
    df = df.withColumn(again, _repeats(first, True))
    repeats = F.col(again)
    begins = F.transform(repeats, lambda x, i: F.when(
        (i > 0) & (_key(x) == _key(F.get(repeats, F.greatest(i - 1, F.lit(0))))), 0).otherwise(i))
    doublings = F.sequence(F.lit(0), F.ceil(F.log2(F.size(repeats) + F.lit(1))).cast("int"))
    df = df.withColumn(starts, F.reduce(doublings, begins, lambda found, step: F.transform(found, lambda v, i: F.greatest(
        v, F.get(found, (i - F.pow(F.lit(2), step)).cast("int"))))))
    # Zipped rather than looked up: the optimiser may move a column used once into a lambda.
    numbers = F.transform(F.col(starts), lambda start, i: i - start + 1)
    numbered = F.zip_with(repeats, numbers, lambda x, number: _packed(
        F.xxhash64(_key(x), number), x.bitwiseAND((1 << PLACE_BITS) - 1)))
    df = df.withColumn(kmers, F.when(F.size(repeats) == 0, F.col(first)).otherwise(
        F.sort_array(F.concat(_repeats(first, False), numbered))))

    found = F.col(kmers)
    places = F.when(F.size(found) > 0, F.sequence(F.lit(0), F.size(found) - 1)).otherwise(F.array().cast("array<int>"))
    heads = F.filter(places, lambda i: (i == 0) | (_bin(F.get(found, i)) != _bin(F.get(found, F.greatest(i - 1, F.lit(0))))))

    def hashed(i: Column) -> Column:
        own = F.get(found, i)
        chosen = F.filter(F.slice(found, i + 1, TUPLE), lambda x: _bin(x) == _bin(own))
        in_order = F.sort_array(F.transform(chosen, lambda x: F.struct(
            x.bitwiseAND((1 << PLACE_BITS) - 1).alias("place"), _key(x).alias("key"))))
        value = F.xxhash64(F.transform(in_order, lambda x: x["key"]))
        return F.shiftleft(_bin(own), 32).bitwiseOR(F.shiftrightunsigned(value, 32))

    return df.withColumn(name, F.transform(heads, hashed)).drop(words, first, again, starts, kmers)


def likeness(one: str, other: str) -> Column:
    """The share of bins in which two signatures agree, from 0 to 1; two empty signatures are alike."""
    def bins(name: str) -> Column:
        return F.transform(name, lambda value: F.shiftright(value, 32))

    used = F.size(F.array_union(bins(one), bins(other)))
    return F.when(used == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / used)


def as_text(signature: str) -> Column:
    """A signature as hexadecimal text, ten digits per bin."""
    return F.array_join(F.transform(signature, lambda value: F.lpad(F.hex(value), 10, "0")), "")
