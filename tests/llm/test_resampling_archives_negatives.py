"""Importance resampling, page archives and hard negatives against plain models, on rows made up for these tests."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives, importance, warc

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def _runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _resampled(docs, target, percent, least_words=20):
    bucket = lambda run: zlib.crc32(run.encode()) % 10_000
    corpus = Counter(bucket(run) for _, text in docs for run in _runs(text)[1])
    wanted = Counter(bucket(run) for text in target for run in _runs(text)[1])
    wide, narrow = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    found = []
    for doc_id, text in docs:
        words, runs = _runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * wide / ((corpus[b] + 1) * narrow))) for b in map(bucket, runs))
        score = None
        if doc_id is not None:
            noise = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
            score = weight + math.floor(-1000 * math.log(-math.log(noise)))
        found.append((doc_id, words, len(runs), weight, score))
    order = sorted((-score, doc_id) for doc_id, words, _, _, score in found if words >= least_words and doc_id is not None)
    return found, {doc_id: place + 1 for place, (_, doc_id) in enumerate(order[:percent * len(order) // 100])}


def test_importance_resampling_equals_brute_force(spark):
    pick = random.Random(2)
    words = ["the", "The", "cat", "Straße", "数据", "x1", "naïve", "run"] + [f"w{i}" for i in range(300)]
    docs = [(i, ", ".join(pick.choices(words, k=pick.choice((3, 19, 20, 60, 400))))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, " ,;\x00\x7f"), (903, "same " * 50), (904, "same " * 50), (None, "no id " * 30),
             (905, "long " + "a" * 6_000_000)]
    target = [" ".join(pick.choices(words[:40], k=30)) for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"weight": F.lit("clash"), "rank": F.lit("clash")})
    got = importance.importance_resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), 25).collect()
    rows, ranks = _resampled(docs, target, 25)
    assert sorted(((r.doc_id, r.n_words, r.n_features, r.weight, r.score) for r in got), key=str) == sorted(rows, key=str)
    assert {r.doc_id: r["rank"] for r in got if r["rank"]} == ranks
    assert len(ranks) > 10


def test_importance_of_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c " * 10)] * 3 + [(2, "d e f " * 10)], "doc_id long, text string")
    none = docs.limit(0)
    drawn = importance.importance_resample(docs, none.select("text"), 50).where("rank is not null").collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2]
    assert importance.importance_resample(none, docs.select("text"), 50).count() == 0


def _archived(rows, revisit_from=1000):
    groups, want = defaultdict(list), []
    for page_id, html in rows:
        groups[(html or "").encode()].append(page_id)
    for payload, ids in groups.items():
        keeper = max((i for i in ids if i is not None), default=None)
        first = True
        for page_id in sorted(ids, key=lambda i: (i is not None, i or 0)):
            whole = len(payload) < revisit_from or len(ids) == 1 or (page_id == keeper and first)
            first = first and not (page_id == keeper and whole)
            want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if whole else "revisit",
                         None if whole else keeper))
    return sorted(want, key=str)


def _pages():
    long, other = "<p>é数</p>" * 200, "<b>" + "z" * 2000
    rows = [(i, f"<p>page {i}</p>" * (i % 90)) for i in range(1, 300)]
    rows += [(i, long) for i in range(1000, 1400)] + [(2000, other), (2000, other), (5, other), (3000, "short"), (3001, "short"),
             (4000, None), (4001, ""), (None, long), (None, "<p>no id</p>"), (5000, "a\r\n\r\nWARC/1.1\r\n" * 90)]
    return rows


def test_archives_return_every_page(spark, scratch):
    rows = _pages()
    pages = spark.createDataFrame([(i, f"http://x.org/ä b\r\n?q={i}", html) for i, html in rows], "page_id long, url string, html string")
    pages = pages.withColumn("digest", F.lit("clash"))
    contents = []
    for run, parts in enumerate((1, 7)):  # the partitioning of the table leaves no mark on the files
        folder = f"file://{scratch}/run{run}"
        manifest = warc.write_warc(pages.repartition(parts), folder, records_per_shard=100, file_bytes=3000)
        assert manifest.count() > 10 and manifest.agg(F.sum("records")).first()[0] == len(rows)
        files = sorted(name for name in os.listdir(f"{scratch}/run{run}") if name.endswith(".gz"))
        assert files == sorted(r.name for r in manifest.collect())
        contents.append([open(f"{scratch}/run{run}/{name}", "rb").read() for name in files])
    assert contents[0] == contents[1]
    assert gzip.decompress(contents[0][0]).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    back = warc.read_warc(spark, f"file://{scratch}/run0").collect()
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in back), key=str) == _archived(rows)
    kept = {(r.payload_digest): r.html for r in back if r.html is not None}
    assert sorted((str(r.page_id), kept[r.payload_digest]) for r in back) == sorted((str(i), html or "") for i, html in rows)
    with pytest.raises(FileExistsError):
        warc.write_warc(pages, f"file://{scratch}/run0")


def test_an_empty_table_gives_an_empty_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_warc(none, f"file://{scratch}/none").count() == 0
    assert warc.read_warc(spark, f"file://{scratch}/none").count() == 0


def _mined(rows, anchors, positives=5, negatives=3):
    found, done = [], set()
    for anchor_id, label, vector in sorted(anchors):
        if anchor_id in done:
            continue
        done.add(anchor_id)
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows
                        if i != anchor_id and len(v) == len(vector))
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            fits = [o for o in others if o[2] != label and -50 * score <= -100 * o[0] <= -95 * score][:negatives]
            found += [(anchor_id, positive, place + 1, i, -score, -s) for place, (s, i, _) in enumerate(fits)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    pick = np.random.default_rng(4)
    centres = pick.integers(-60, 60, (12, 9))
    vectors = centres[pick.integers(0, 12, 600)] + pick.integers(-25, 25, (600, 9))
    vectors[100:300] = vectors[100]  # a third of the rows are the same vector
    rows = [(i, int(pick.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, 1, [3, 4]), (750, 2, [3, 5]), (751, 1, [4, 4]), (752, 1, [0] * 9), (20, 3, rows[20][2]), (801, 1, [7]), (802, 1, [9])]
    odd = [(900, None, [1] * 9), (950, 1, None), (951, 1, [1, None] + [1] * 7), (None, 1, [1] * 9), (953, 2, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("rank", F.lit("clash"))
    got = hard_negatives.mine_hard_negatives(frame, frame.where("vec_id % 10 = 0 or vec_id > 700"))
    want = _mined(rows, [r for r in rows if r[0] % 10 == 0 or r[0] > 700])
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300
    assert hard_negatives.mine_hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_cells_are_left_out_when_no_window_can_need_them():
    pick = np.random.default_rng(1)
    centres = pick.normal(0, 100, (8, 16))
    vectors = np.round(np.repeat(centres, 500, axis=0) + pick.normal(0, 3, (4000, 16))).astype(np.int64)
    books = {16: tuple(map(hard_negatives._codewords, hard_negatives._halves(vectors)))}
    block = hard_negatives.CellBlock(np.arange(4000), np.zeros(4000, np.int64), vectors, books)
    taken = []
    plain = hard_negatives.Goal.add
    goal = hard_negatives.Goal(float("-inf"), float("inf"), 5, [])
    goal.add = lambda scores, ids: (taken.append(len(ids)), plain(goal, scores, ids))
    block.search(7, 0, vectors[7], [goal], True)
    scores = vectors @ vectors[7]
    best = sorted((-int(s), i) for i, s in enumerate(scores) if i != 7)[:5]
    assert goal.found == best and sum(taken) < 1500
