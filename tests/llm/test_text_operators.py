"""The text operators on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import itertools
import math
import random
import re
import struct
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (bit_sliced, components, labelled, mixing, ngram_join, order_minhash, page_text, preferences,
                         quality, sentence_pieces, token_files, toxicity)
from tessera.llm.storage import Scratch

TEXTS = "doc_id long, text string"


def _sets(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def _brute_components(rows, width, percent):
    sets = {i: _sets(text, width) for i, text in rows if i is not None}
    found = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, one in sets.items():
            for j, other in sets.items():
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    low = min(found[i], found[j])
                    changed |= found[i] != low or found[j] != low
                    found[i] = found[j] = low
    return {i: (len(sets[i]), found[i]) for i in sets}


def test_ngram_join_equals_brute_force(spark):
    pick = random.Random(5)
    base = [f"w{pick.randrange(400)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One"), (5, "one two"), (None, "one")]
    for i in range(10, 90):  # near copies with up to four changed words
        words = list(base)
        for _ in range(pick.randrange(5)):
            words[pick.randrange(len(words))] = f"x{pick.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(f"w{pick.randrange(400)}" for _ in range(60))) for i in range(100, 130)]
    rows += [(200, rows[20][1]), (7, rows[20][1]), (7, rows[20][1])]
    for i in range(300, 390, 3):  # the last two of three texts are alike, the first has mostly the same rare shingles
        words = [f"f{i}w{place}" for place in range(22)]
        rows += [(i, " ".join(["x", *words[1:]])), (i + 1, " ".join([*words[:-1], "y"])), (i + 2, " ".join(words))]
    docs = spark.createDataFrame(rows, TEXTS).withColumn("component_id", F.lit("clash"))
    for width, percent in ((3, 90), (5, 80)):
        got = ngram_join.ngram_jaccard_components(docs, width, percent).collect()
        want = _brute_components(rows, width, percent)
        assert len(got) == len(rows)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert ngram_join.ngram_jaccard_components(docs.limit(0)).count() == 0


def test_ngram_join_compares_few_texts_of_a_family_that_do_not_link(spark, monkeypatch):
    pick = random.Random(8)
    base = [f"w{place}" for place in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 121):  # all share one changed word; seven more changes each keep them apart
        words = list(base)
        for place in pick.sample(range(20, 300), 7):
            words[place] = f"x{i}"
        words[10] = "shared"
        rows.append((i, " ".join(words)))
    stored, store = [], Scratch.store

    def counted(self, df, name):
        table = store(self, df, name)
        if table.columns == ["a", "b"]:
            stored.append(table.count())
        return table

    monkeypatch.setattr(Scratch, "store", counted)
    got = ngram_join.ngram_jaccard_components(spark.createDataFrame(rows, TEXTS), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_components(rows, 3, 90)
    assert max(stored) < 20 * len(rows)


def test_ngram_join_does_not_pair_all_texts_that_share_a_passage(spark, monkeypatch):
    pick = random.Random(9)
    base = [f"w{place}" for place in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 121):  # every second one has the same passage; eight more changes each keep them apart
        words = list(base)
        for place in pick.sample(range(20, 300), 8):
            words[place] = f"x{i}"
        if i % 2:
            words[5:15] = [f"p{place}" for place in range(10)]
        rows.append((i, " ".join(words)))
    rows += [(200 + i, rows[i][1] + " end") for i in range(1, 11)]  # these link with one text each
    met, store = [], Scratch.store

    def counted(self, df, name):
        table = store(self, df, name)
        if "shingle" in table.columns:
            met.extend(row["count"] ** 2 for row in table.groupBy("centre", "shingle").count().collect())
        return table

    monkeypatch.setattr(Scratch, "store", counted)
    got = ngram_join.ngram_jaccard_components(spark.createDataFrame(rows, TEXTS), 3, 90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_components(rows, 3, 90)
    assert sum(met) < 20 * len(rows)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5)], "a long, b long")
    with Scratch(spark, "test") as scratch:
        got = {r.node: r.component for r in components.connected_components(links, scratch).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_top_k_equals_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = pick.integers(-40, 40, (300, 7))
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6, 7]), (None, [1] * 7), (903, [1, 2]), (904, [1 << 40] * 7)]
    whole = [*enumerate(vectors), (904, np.array(odd[-1][1]))]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score)
           for r in bit_sliced.top_k_inner_products(df, df.where("vec_id % 50 = 0"), 5).collect()}
    want = {}
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[q] @ v), i) for i, v in whole if i != q)[:5]
        want |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want
    assert bit_sliced.top_k_inner_products(df.limit(0), df, 5).count() == 0


def test_large_components_count_until_a_score_overflows(spark):
    ends = np.array([[-(1 << 63), 5], [(1 << 63) - 1, 7], [0, 9]])
    block = bit_sliced.SlicedBlock(np.arange(3), ends)
    assert [a.tolist() for a in block.top(np.array([9]), np.array([[1, 0]]), 2)] == [[0, 0], [1, 2], [(1 << 63) - 1, 0]]
    with pytest.raises(OverflowError):
        block.top(np.array([9]), np.array([[2, 0]]), 1)
    df = spark.createDataFrame([([2.0 ** 30, -0.5],), ([float("nan"), float("inf")],)], "v array<float>")
    assert [r[0] for r in df.select(bit_sliced.whole_steps("v")).collect()] == [[1 << 38, -128], [None, None]]


def _labelled(spark):
    """Made-up texts: insults mark the toxic ones, symbols the bad ones."""
    pick = random.Random(2)
    docs, labels = [], []
    for i in range(400):
        words = [pick.choice(("river", "stone", "house", "garden", "letter", "window")) + pick.choice(("", "s", "ly"))
                 for _ in range(60)]
        toxic, bad = i % 4 == 0, i % 5 == 0
        if toxic:
            for _ in range(3):
                words[pick.randrange(60)] = pick.choice(("blockhead", "nitwit"))
        docs.append((i, " ".join(word + "%%#" * bad for word in words)))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(None, 1, 1), (5000, None, None)]
    return (spark.createDataFrame(docs, TEXTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_classifiers_on_held_out_texts(spark):
    docs, labels = _labelled(spark)
    seen, other = labels.where("doc_id < 300 or doc_id is null"), docs.where("doc_id >= 300").join(labels, "doc_id")
    vote = quality.fit_neighbour_vote(docs, seen)
    assert quality.with_quality(other, vote).where("(score >= 0.7) <> (quality = 1)").count() == 0
    lexicon = toxicity.fit_toxic_lexicon(docs, seen)
    assert toxicity.with_toxicity(other, lexicon).where("(score >= 0.7) <> (toxic = 1)").count() == 0
    assert lexicon.score("What a BL0CKHEАD, nïtwit, nitwit you are") >= 0.7  # a digit, a Cyrillic letter, an accent
    odd = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a " * 50_000, "z")], TEXTS + ", score string")
    for scored in (quality.with_quality(odd, vote), toxicity.with_toxicity(odd, lexicon)):
        assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.columns == ["doc_id", "text", "score"]
    none = labels.limit(0)
    assert quality.with_quality(odd, quality.fit_neighbour_vote(docs, none)).first().score == 0.5
    assert toxicity.with_toxicity(odd, toxicity.fit_toxic_lexicon(docs, none)).first().score < 0.5


def test_labelled_sample_is_picked_among_the_texts_at_hand(spark):
    docs = spark.createDataFrame([(i, "text") for i in range(0, 2000, 100)], TEXTS)
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 200 == 0).cast("int").alias("toxic"))
    sample = labelled.labelled_sample(docs, labels, "toxic", 8)
    assert {r.label: r["count"] for r in sample.groupBy("label").count().collect()} == {0: 8, 1: 8}


def test_text_terms_do_not_depend_on_the_next_text():
    texts = ["a", "", "B9", "ab!", "Two words", "\n", "", "x y"]
    together = quality.text_terms(pa.array(texts))
    assert all((quality.text_terms(pa.array([text]))[0] == row).all() for text, row in zip(texts, together))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    one, two, three = ("one text of five words", "another text that has six words", "the third is unlike the others")
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (7, one), (7, three), (8, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, TEXTS), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(5, one), (None, two), (7, three), (8, "")], key=str)


def _shuffled_texts(plan) -> int:
    """How many rows with a column ``text`` the exchanges of an executed plan wrote."""
    written = plan.metrics().get("shuffleRecordsWritten")
    own = written.get().value() if written.isDefined() and "text#" in plan.output().mkString(" ") else 0
    return own + sum(_shuffled_texts(plan.children().apply(place)) for place in range(plan.children().size()))


def test_texts_without_copies_are_not_shuffled_to_drop_the_others(spark):
    rows = [(i, " ".join(f"w{i}x{place}" for place in range(20))) for i in range(200)]
    docs = spark.createDataFrame(rows + [(1000 + i, text) for i, text in rows[:10]], TEXTS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted(map(tuple, kept.collect())) == rows
        assert 10 <= _shuffled_texts(kept._jdf.queryExecution().executedPlan()) < 20
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_sketches_part_unlike_texts_and_never_linked_ones():
    pick = np.random.default_rng(3)
    for size, changed in itertools.product((1, 9, 400, 3000), (0, 1, 5, 40, 200, 1500)):
        hashes = pick.choice(1 << 48, size + changed, replace=False).astype(np.uint64)
        one, other = np.sort(hashes[:size]), np.sort(hashes[changed:])
        sketches = ngram_join._sketches(np.concatenate((one, other)), np.array([size, size])).to_pylist()
        flipped = sum(((x ^ y) & (1 << 64) - 1).bit_count() for x, y in zip(*sketches))
        differences = 2 * min(size, changed)
        assert flipped <= differences
        if differences <= 400:
            assert flipped >= 0.8 * differences


def test_common_words_do_not_push_out_a_toxic_one(spark):
    """The texts are made up: 4,000 words that all of them hold, and an insult in some toxic ones."""
    pick = random.Random(4)
    common = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(4000)]
    docs = []
    for i in range(120):
        at = pick.randrange(4000)
        docs.append((i, " ".join(common[:at] + ["nitwit"] * (i % 4 == 1) + common[at:])))
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    lexicon = toxicity.fit_toxic_lexicon(spark.createDataFrame(docs, TEXTS), labels)
    assert list(lexicon.entries) == [" nitwit "]


def test_exception_phrases_do_not_count():
    lexicon = toxicity.ToxicLexicon({" nitwit ": 5.0}, {" nitwit lane "})
    assert lexicon.score("at nitwit lane") == lexicon.score("") < lexicon.score("a nitwit")


def test_pieces_match_the_original_library_and_come_back(spark):
    model = sentence_pieces.read_model()
    texts = ["", " ", "Hello  world ", "\n\nLine\ttwo", "日本語 テキスト 🙂", "<s> </s>", "x" * 3000, "é"]
    assert sentence_pieces.differing_texts(texts, model) == []
    rows = spark.createDataFrame([(i, text, "clash") for i, text in enumerate([*texts, None])], TEXTS + ", piece_ids string")
    got = sentence_pieces.with_decoded_text(sentence_pieces.with_piece_ids(rows, model), model).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == [*texts, ""]


def test_mix_keeps_every_text_and_meets_its_limits(spark):
    rows = [(i, "a" if i % 3 else "b" if i % 2 else None, "word " * (i % 7)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("mix_pass", F.lit("clash"))
    mixed = mixing.mix_sources(docs, max_repeats=1.5).groupBy("source").agg(
        F.count_distinct("doc_id").alias("texts"), F.count("*").alias("uses"), F.max("mix_pass").alias("last")).collect()
    assert {r.source: r.texts for r in mixed} == {"a": 2000, "b": 500, None: 500}
    assert {r.source: r["last"] for r in mixed} == {"a": 0, "b": 1, None: 1}
    assert all(abs(r.uses - 750) < 60 for r in mixed if r.source != "a")
    spent = mixing.mix_sources(docs, budget=4000).agg(F.sum(mixing.estimated_tokens())).first()[0]
    assert abs(spent - 4000) < 40
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_order_minhash_sees_order_and_copies(spark):
    pick = random.Random(1)
    words = [f"w{pick.randrange(5000)}" for _ in range(600)]
    texts = [" ".join(words), " ".join(words), " ".join(words[300:] + words[:300]), " ".join(words[:590]),
             "a b " * 4000, "one", "", None, "unrelated words only here"]
    df = order_minhash.with_order_minhash(spark.createDataFrame(list(enumerate(texts)), TEXTS), "text", "signature")
    first = df.where("doc_id = 0").select(F.col("signature").alias("of_first"))
    near = {r.doc_id: r.near for r in df.join(F.broadcast(first)).select(
        "doc_id", order_minhash.likeness("signature", "of_first").alias("near")).collect()}
    assert near[1] == 1.0 and near[3] > 0.8 and near[2] < near[3] and near[5] == near[6] == near[7] == near[8] == 0.0
    assert df.where("doc_id in (6, 7)").select(order_minhash.likeness("signature", "signature")).first()[0] == 1.0


def test_token_counts_across_block_borders(spark, scratch):
    sizes = [3, 0, 0, 17, 1, 40, 2]
    tokens = [t for size in sizes for t in [5] * size + [9]]
    np.array(tokens, dtype="<u2").tofile(f"{scratch}/a.bin")
    np.array(tokens[:-1], dtype="<u2").tofile(f"{scratch}/b.bin")  # the last document lacks its end id
    open(f"{scratch}/empty.bin", "wb").close()
    for block in (1, 7, 10_000):
        rows = token_files.document_token_counts(spark, scratch, 9, block_tokens=block).orderBy("path", "document").collect()
        assert [r.n_tokens for r in rows] == sizes + sizes
        assert [r.document for r in rows] == [*range(7), *range(7)]


def test_preferences_share_one_prompt(spark):
    """The conversations are made up."""
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Sum?"), (1, 3, "assistant", "Four"),
              (2, 0, "user", "Same"), (3, None, None, None)] + [(4, t, "user", str(t)) for t in range(2500)]
    rejected = chosen[:3] + [(1, 3, "assistant", "Five"), (2, 0, "user", "Same")] + chosen[6:-1]
    got = {(r.conv_id, r.part): r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    one = got[1, 0]
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nSum?<|end|>\n"
    assert [tuple(p) for p in one.chosen] == [("<|assistant|>\n", False), ("Four<|end|>\n", True)]
    assert [tuple(p) for p in one.rejected] == [("<|assistant|>\n", False), ("Five<|end|>\n", True)]
    assert got[2, 0].prompt and not got[2, 0].chosen and not got[2, 0].rejected
    assert not got[3, 0].prompt and got[3, 0].chosen[0].text == "<|unknown|>\n"
    assert [got[4, part].prompt.count("<|end|>") for part in range(3)] == [1024, 1024, 451] and got[4, 2].chosen


@pytest.fixture(scope="module")
def chain():
    return page_text.fit_block_chain()


def test_page_text(spark, chain):
    page = ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href=x>Menu</a></nav>"
            "<article><h1>Fish &amp; chips</h1><p>One\n two<br>three <b>four</b><p>Five</article>"
            "<div class=\"comments\"><p>First!</p></div><footer>&copy; me</footer>")
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<<>< & <p",)], "html string").withColumn("text", F.lit(1))
    got = [r.text for r in page_text.with_main_text(rows, chain).collect()]
    assert got[:3] == ["Fish & chips One two three four Five", "", ""]
    assert page_text.with_main_text(rows.limit(0), chain).count() == 0


def test_chain_labels_unseen_layouts(chain):
    wrong = total = 0
    for blocks, labels in page_text.labelled_pages(200, seed=99):
        wrong += sum(a != b for a, b in zip(chain.labels(blocks), labels))
        total += len(labels)
    assert wrong <= total // 100


SENTENCES = "The ship left the harbour in the morning and came back with fish. " * 3
FRAMES = ("<article><h1>Title</h1>{}</article>", "<h1>Title</h1>{}", "<div><h1>Title</h1>{}</div>", "<div class='zq'><div><h2>Title</h2>{}</div></div>")


@pytest.mark.parametrize("part", [
    "<aside><p>Not this</p></aside>", "<div class='notice'><p>Not this</p></div>", "<div class='advertisement'><p>Not this</p></div>",
    "<ol class='commentlist'><li><p>Not this</p></li><li>Not this</li></ol>", "<div class='comment-list'><div><p>Not this</p></div></div>",
    "<div id='responses'><p>Not this</p><p>Not this</p></div>", "<div class='top-adverts'>Not this</div>", "<section class='user-comments'><p>Not this</p></section>",
    "<form><p>Not this</p></form>", "<div role='navigation'><a href='#'>Not this</a></div>"])
def test_surroundings_are_left_out_wherever_they_stand(chain, part):
    """The pages are made up, of frames and names that no training page has together."""
    for frame in FRAMES:
        for body in (f"<p>{SENTENCES}</p>{part}<p>{SENTENCES}</p>", f"<p>{SENTENCES}</p><p>{SENTENCES}</p>{part}"):
            text = chain.main_text(f"<html><body><nav><a href='#'>Not this</a></nav>{frame.format(body)}<footer>Not this</footer>")
            assert text == f"Title {SENTENCES}{SENTENCES}".strip()


def test_best_labelling_of_all(chain):
    for blocks, _ in page_text.labelled_pages(60, seed=5):
        blocks = blocks[:9]
        def total(labels):
            return sum(chain.score(b) for b, one in zip(blocks, labels) if one) + sum(chain.pairs[a, b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
        assert abs(total(chain.labels(blocks)) - total(best)) < 1e-9


@pytest.mark.parametrize("page", [
    "<div>" * 20_000 + "</p>" * 20_000, "<a " * 300_000, "<a '\"'>x" * 100_000, "<p><table>" + "<div>x" * 40_000,
    "".join(f"<div class='n{i} comment'>x" for i in range(30_000)), "<script>" * 50_000, "<!--" * 200_000, "< " * 400_000])
def test_broken_pages_take_time_in_proportion(chain, page):
    began = time.process_time()
    chain.main_text(page)
    assert time.process_time() - began < 10


def _made_up_unigram_model() -> bytes:
    """A piece model written field by field: text, score and type of each piece, then the model's kind and rules."""
    def entry(number, data):
        size, value = b"", len(data)
        while value > 127:
            size, value = size + bytes([value & 127 | 128]), value >> 7
        return bytes([number << 3 | 2]) + size + bytes([value]) + data

    def piece(text, score, kind):
        return entry(1, entry(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3)] + [(f"<0x{i:02X}>", 0, 6) for i in range(256)]
    pieces += [(text, -1.0 - i / 3, 1) for i, text in enumerate(["▁", "▁the", "he", "t", "h", "e", "▁t", "cat", "c", "a", "ca", "▁▁", "▁▁▁▁", "é", "at"])]
    return b"".join(piece(*p) for p in pieces) + entry(2, bytes([0x18, 1, 0x98, 2, 1])) + entry(3, bytes([0x18, 1, 0x20, 0, 0x28, 1]))


def test_unigram_pieces_and_long_runs_of_spaces_match_the_original_library():
    pick = random.Random(6)
    texts = ["".join(pick.choice(["the", "cat", "é", "数", "x", "\n"]) + " " * pick.choice([1, 1, 2, 5, 24, 33, 100]) for _ in range(12)) for _ in range(200)]
    assert sentence_pieces.differing_texts(texts, sentence_pieces.read_model()) == []
    unigram = _made_up_unigram_model()
    assert sentence_pieces.PieceModel.parse(unigram).kind == sentence_pieces.UNIGRAM
    assert sentence_pieces.differing_texts(["the cat", "catheat", "", "é 数 the", "tttt aa"], unigram) == []


def test_a_mix_meets_its_entropy_or_says_that_none_does(spark):
    docs = spark.createDataFrame([(i, "a" if i % 10 else "b" if i % 20 else "c", "word " * 4) for i in range(4000)], "doc_id long, source string, text string")
    for wanted in (1.5, 0.5, 0.2):
        uses = [r["count"] for r in mixing.mix_sources(docs, entropy=wanted, budget=20_000).groupBy("source").count().collect()]
        assert abs(-sum(n / sum(uses) * math.log2(n / sum(uses)) for n in uses) - wanted) < 0.05
    with pytest.raises(ValueError):
        mixing.mix_sources(docs.where("source <> 'a'"), entropy=0.5)


def test_a_very_long_word_is_learned_by_its_beginning(spark):
    word = "xyz" * 400_000
    stems = toxicity._stems(toxicity.folded(f"one {word}"))
    assert max(map(len, stems)) == toxicity.LONGEST_STEM and len(stems) < 80
