"""Text toxicity from a weighted lexicon, matched in one pass over each text.

Texts are folded first: accents, look-alike letters of other scripts and digits
that stand for letters all become plain letters, and everything else a space. An
Aho-Corasick automaton then finds every lexicon entry at once. The weights of the
matches are summed, leaving out matches inside an exception phrase, and set
against the length of the text.

The lexicon is learned from labelled texts. An entry is a word or the beginning of
a word that toxic texts hold far more often than others. Exception phrases are
words and word pairs around an entry that occur in texts labelled as not toxic.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.labelled import fold, labelled_sample
from tessera.llm.storage import small_arrow_batches
from tessera.tables import read_table

LABELLED_PER_CLASS = 4000
SHORTEST_STEM, LONGEST_STEM = 4, 64   # characters of a word's beginning, with the space before it
MIN_EVIDENCE = 12.0       # log-likelihood ratio that an entry needs against chance
MIN_ODDS = 8.0            # times as frequent in toxic texts as in others
FLAGGED = 0.7

# Digits and signs written for letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
              "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k",
              "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}


class _Folding(dict):
    """Character to folded text, worked out when a character is first met."""

    def __missing__(self, code: int) -> str:
        letters = []
        for char in unicodedata.normalize("NFKD", chr(code).lower()):
            char = SUBSTITUTIONS.get(char) or LOOKALIKES.get(char) or char
            if char.isalpha():
                letters.append(char)
            elif not unicodedata.combining(char):
                letters.append(" ")
        self[code] = "".join(letters)
        return self[code]


_FOLDING = _Folding()


def folded(text: str) -> str:
    """``text`` in plain lower-case letters and spaces, with a space at both ends."""
    return f" {text.translate(_FOLDING)} "


def _stems(text: str) -> set[str]:
    """The beginnings of every distinct word of a folded text; a whole word ends in a space.

    A longer word, such as an encoded image, is known by its first ``LONGEST_STEM`` characters."""
    found = set()
    for word in set(text.split()):
        whole = f" {word} "[:LONGEST_STEM]
        found.update(whole[:end] for end in range(min(SHORTEST_STEM + 1, len(whole)), len(whole) + 1))
    return found


@dataclass
class ToxicLexicon:
    """Entries with weights, exception phrases, and how match weight becomes a score."""

    entries: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    scale: tuple[float, float, float] = (-4.0, 1.0, 1.0)  # constant, per weight, per weight and length

    def __post_init__(self):
        self._automaton = None

    def __getstate__(self):
        return {**self.__dict__, "_automaton": None}

    def matches(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, entry) of the entries in a folded text, outside exception phrases."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in {*self.entries, *self.exceptions}:
                self._automaton.add_word(entry, entry)
            if self.entries:
                self._automaton.make_automaton()
        if not self.entries:
            return
        found = [(end - len(entry) + 1, end + 1, entry) for end, entry in self._automaton.iter(text)]
        excused = sorted((start, end) for start, end, entry in found if entry in self.exceptions)
        begins = [start for start, _ in excused]
        reach = list(accumulate((end for _, end in excused), max))  # how far the phrases begun so far go
        for start, end, entry in found:
            begun = bisect_right(begins, start)
            if entry in self.entries and not (begun and reach[begun - 1] >= end):
                yield start, end, entry

    def load(self, text: str) -> tuple[float, float]:
        """Total match weight of a raw text, and that weight per 1,000 characters."""
        text = folded(text)
        weight = sum(self.entries[entry] for _, _, entry in self.matches(text))
        return math.log1p(weight), math.log1p(1000 * weight / max(len(text), 200))

    def score(self, text: str) -> float:
        """From 0 to 1; a text without matches, also an empty one, gets the lowest score."""
        weight, density = self.load(text)
        value = self.scale[0] + self.scale[1] * weight + self.scale[2] * density
        return 1 / (1 + math.exp(-max(min(value, 500), -500)))


def _telling(toxic_texts: int, clean_texts: int) -> Column:
    """Whether a beginning held by ``toxic`` and ``clean`` of so many texts marks toxic ones."""
    t, c, share = F.col("toxic"), F.col("clean"), toxic_texts / (toxic_texts + clean_texts)
    evidence = t * F.log(t / ((t + c) * share)) + F.when(
        c > 0, c * F.log(c / ((t + c) * max(1 - share, 1e-9)))).otherwise(0.0)
    odds = ((t + 0.5) / (toxic_texts + 1)) / ((c + 0.5) / (clean_texts + 1))
    return (evidence >= MIN_EVIDENCE) & (odds >= MIN_ODDS)


def _choose_entries(toxic: dict[str, int], clean: dict[str, int], toxic_texts: int, clean_texts: int) -> dict[str, float]:
    """The shortest of some telling beginnings, lengthened as long as they keep their texts."""
    def odds(stem: str) -> float:
        return ((toxic[stem] + 0.5) / (toxic_texts + 1)) / ((clean[stem] + 0.5) / (clean_texts + 1))

    longer: dict[str, str] = {}
    for stem in toxic:
        parent = stem[:-1]
        if parent in toxic and toxic[stem] > toxic.get(longer.get(parent, ""), 0):
            longer[parent] = stem
    entries: dict[str, float] = {}
    shortest: set[str] = set()
    for stem in sorted(toxic, key=len):
        if not any(stem[:end] in shortest for end in range(1, len(stem))):
            shortest.add(stem)
            while stem in longer and toxic[longer[stem]] >= 0.95 * toxic[stem]:
                stem = longer[stem]
            entries[stem] = math.log(odds(stem))
    return entries


def fit_toxic_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = LABELLED_PER_CLASS,
                      exceptions: Iterable[str] = ()) -> ToxicLexicon:
    """Learn from at most ``per_class`` labelled texts of each class.

    ``exceptions`` are further phrases in which no entry counts. Without labelled
    toxic texts the lexicon is empty and every score is low.
    """
    small_arrow_batches(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, per_class)
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}

    toxic_texts, clean_texts = sizes.get(1, 0), sizes.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for text, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[value].update(_stems(folded(text)))
        for value, held in enumerate(seen):
            texts, none = pa.array(list(held.values()), pa.int64()), pa.array(np.zeros(len(held), np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(held), pa.string()), *((texts, none) if value else (none, texts))], ["stem", "toxic", "clean"])

    found = []
    if toxic_texts:
        counts = sample.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        found = counts.where(F.col("toxic") >= max(3, toxic_texts // 200)).where(
            _telling(toxic_texts, clean_texts)).orderBy("stem").collect()
    lexicon = ToxicLexicon(_choose_entries(
        {row.stem: row.toxic for row in found}, {row.stem: row.clean for row in found}, toxic_texts, clean_texts))
    if lexicon.entries:
        share = sizes[1] / sum(sizes.values())
        lexicon = ToxicLexicon(_widely_used(sample, lexicon, min(share, 0.99)))
        lexicon.exceptions = {folded(phrase) for phrase in exceptions} | _learned_exceptions(sample, lexicon)
    lexicon.scale = _fitted_scale(sample, lexicon)
    return lexicon


def _surroundings(sample: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """(entry, word, before, after, label) of every lexicon match in the sample, once per text."""
    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for row, (text, label) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                text = f" {' '.join(folded(text).split())} "
                for start, end, entry in lexicon.matches(text):
                    stop = text.index(" ", max(end - 1, start + 1))
                    before = text[text.rfind(" ", 0, start) + 1:start]
                    after = text[stop + 1:].split(" ", 1)[0] if stop + 1 < len(text) else ""
                    found.add((row, entry, text[start + 1:stop], before, after, label))
            columns = list(zip(*found))[1:] if found else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.string()) for c in columns[:4]] + [pa.array(columns[4], pa.int32())],
                ["entry", "word", "before", "after", "label"])

    return sample.mapInArrow(around, "entry string, word string, before string, after string, label int")


def _widely_used(sample: DataFrame, lexicon: ToxicLexicon, share: float) -> dict[str, float]:
    """The entries that toxic texts use in many different surroundings.

    The words of one toxic text with many copies always have the same neighbours.
    """
    uses = {row.entry: row.uses for row in _surroundings(sample.where("label = 1"), lexicon).groupBy("entry").agg(
        F.count_distinct("before", "after").alias("uses")).collect()}
    return {entry: weight for entry, weight in lexicon.entries.items()
            if uses.get(entry, 0) * math.log(1 / share) >= MIN_EVIDENCE}


def _learned_exceptions(sample: DataFrame, lexicon: ToxicLexicon) -> set[str]:
    """Words and word pairs around an entry that occur in several clean texts and in far fewer toxic ones."""
    phrases = F.array("word", F.concat_ws(" ", "before", "word"), F.concat_ws(" ", "word", "after"))
    counts = (_surroundings(sample, lexicon).select(F.explode(phrases).alias("phrase"), "label").groupBy("phrase")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")))
    return {f" {row.phrase.strip()} " for row in counts.where("clean >= 3 and clean > 4 * toxic").collect()}


def _fitted_scale(sample: DataFrame, lexicon: ToxicLexicon) -> tuple[float, float, float]:
    """Logistic regression of the label on match weight and density, by Newton steps."""
    def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [lexicon.load(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.float64()), pa.array([p[1] for p in pairs], pa.float64()),
                 batch.column(1)], ["weight", "density", "label"])

    rows = sample.mapInArrow(loads, "weight double, density double, label int").toArrow()
    truth = rows.column(2).to_numpy()
    if not lexicon.entries or len(set(truth)) < 2:
        return ToxicLexicon.scale
    inputs = np.column_stack([np.ones(len(truth)), rows.column(0).to_numpy(), rows.column(1).to_numpy()])
    balance = np.where(truth == 1, len(truth) / (2 * truth.sum()), len(truth) / (2 * (1 - truth).sum()))
    fit, penalty = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2]) * len(truth)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-inputs @ fit))
        slope = inputs.T @ (balance * (truth - guess)) - penalty @ fit
        fit = fit + np.linalg.solve((inputs * (balance * guess * (1 - guess))[:, None]).T @ inputs + penalty, slope)
    return tuple(float(x) for x in fit)


def with_toxicity(docs: DataFrame, lexicon: ToxicLexicon) -> DataFrame:
    """``docs`` with a toxicity ``score`` from 0 to 1 per row; a column of that name is replaced.

    Null texts count as empty, and empty texts get the lowest score.
    """
    small_arrow_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text) for text in texts.to_pylist()], pa.float64())

    return docs.withColumn("score", toxicity(F.coalesce("text", F.lit(""))))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every text of ``documents``, learning from two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    lexicon = fit_toxic_lexicon(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return with_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= FLAGGED).cast("int").alias("predicted"))
