"""SentencePiece encoding and decoding on the tokenizers library.

A ``.model`` file is a protobuf message. It is read here field by field, and the
same tokenizer is rebuilt from it: the normaliser, the space marker, the pieces
with their scores or merge order, and the byte pieces for characters without a
piece of their own. Both kinds of model are supported: unigram models keep their
scores; in BPE models the scores give the order of merges.

Batches are encoded by several threads per task (``spark.task.cpus``).
:func:`differing_texts` compares the result with the original library.
"""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tessera.llm.storage import small_arrow_batches
from tessera.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces
UNIGRAM, BPE = 1, 2
WORDS_KEPT = 100_000
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one protobuf message."""
    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = message[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(message):
        tag, at = number(at)
        kind = tag & 7
        if kind == 0:
            value, at = number(at)
        elif kind == 2:
            size, at = number(at)
            value, at = message[at:at + size], at + size
        elif kind in (1, 5):
            size = 8 if kind == 1 else 4
            value, at = message[at:at + size], at + size
        else:
            raise ValueError(f"not a SentencePiece model: wire type {kind}")
        yield tag >> 3, value


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)  # text, score, type
    kind: int = UNIGRAM
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, b"\0" * 4))[0],
                                     piece.get(3, NORMAL)))
            elif number == 2:
                model.kind = dict(_fields(value)).get(3, UNIGRAM)
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.add_dummy_prefix = bool(rules.get(3, 1))
                model.remove_extra_whitespaces = bool(rules.get(4, 1))
                model.escape_whitespaces = bool(rules.get(5, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model

    @property
    def unknown(self) -> int:
        return next(i for i, (_, _, kind) in enumerate(self.pieces) if kind == UNKNOWN)

    def merges(self) -> list[tuple[str, str]]:
        """Pairs of pieces in the order in which BPE joins them: by the score of what they make.

        Pieces of equal score, such as runs of spaces, are joined from the left: the longest
        left piece goes on growing before a new one begins."""
        times = Counter(score for _, score, kind in self.pieces if kind == NORMAL)
        ids = {text: i for i, (text, _, kind) in enumerate(self.pieces) if kind in (NORMAL, USER_DEFINED)}
        found = []
        for text, score, kind in self.pieces:
            if kind == NORMAL:
                found += [(-score, -cut if times[score] > 1 else 0, ids[text[:cut]], ids[text[cut:]], text[:cut], text[cut:])
                          for cut in range(1, len(text)) if text[:cut] in ids and text[cut:] in ids]
        return [(left, right) for *_, left, right in sorted(found)]

    def tokenizer(self) -> Tokenizer:
        has_bytes = any(kind == BYTE for _, _, kind in self.pieces)
        if self.kind == UNIGRAM:
            rebuilt = Tokenizer(models.Unigram([(t, s) for t, s, _ in self.pieces], self.unknown, has_bytes))
        else:
            rebuilt = Tokenizer(models.BPE({t: i for i, (t, _, _) in enumerate(self.pieces)}, self.merges(),
                                           unk_token=self.pieces[self.unknown][0], fuse_unk=True,
                                           byte_fallback=has_bytes))
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        if self.escape_whitespaces:
            steps.append(normalizers.Replace(" ", SPACE))
        rebuilt.normalizer = normalizers.Sequence(steps)
        if not any(SPACE in text.lstrip(SPACE) for text, _, kind in self.pieces if kind == NORMAL):
            # No piece goes on after a word into the next space, so words can be encoded one by one.
            rebuilt.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
        rebuilt.decoder = decoders.Sequence(
            [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
            + ([decoders.Strip(" ", 1, 0)] if self.add_dummy_prefix else []))
        return rebuilt


class PieceCoder:
    """Encodes and decodes batches with the rebuilt tokenizer.

    Where a model lets every word be encoded by itself, each distinct word is
    encoded once and remembered, up to ``WORDS_KEPT`` words per task.
    """

    def __init__(self, model: bytes, threads: int = 1):
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        parsed = PieceModel.parse(model)
        self.tokenizer = parsed.tokenizer()
        self.by_word = (self.tokenizer.pre_tokenizer is not None and parsed.add_dummy_prefix
                        and parsed.escape_whitespaces and not parsed.remove_extra_whitespaces and not parsed.charsmap
                        and any(text == SPACE for text, _, _ in parsed.pieces))
        self.begins_word = np.array([text.startswith(SPACE) for text, _, _ in parsed.pieces])
        self.strip = parsed.add_dummy_prefix
        self.bytes = [bytes([int(text[3:-1], 16)]) if kind == BYTE else text.replace(SPACE, " ").encode()
                      for text, _, kind in parsed.pieces]
        self._words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(one.ids, dtype=np.int32).tobytes()
                for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of single words, encoded as the words of a few longer texts."""
        found = []
        texts = [words[start:start + 4000] for start in range(0, len(words), 4000)]
        for part, one in zip(texts, self.tokenizer.encode_batch_fast(
                [" ".join(part) for part in texts], add_special_tokens=False)):
            ids = np.array(one.ids, dtype=np.int32)
            cuts = [*np.flatnonzero(self.begins_word[ids]).tolist(), len(ids)]
            found += [ids[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of every text, as 32-bit integers."""
        split = [text.split(" ") if self.by_word and text and SPACE not in text else [] for text in texts]
        # An empty word is a second space in a row; such texts are encoded whole.
        split = [words if "" not in words else [] for words in split]
        whole = [i for i, words in enumerate(split) if not words and texts[i]]
        if len(self._words) > WORDS_KEPT:
            self._words = {}
        new = list({word for words in split for word in words if word not in self._words})
        self._words.update(zip(new, self._word_ids(new)))
        found = [b"".join(map(self._words.__getitem__, words)) for words in split]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            found[i] = ids
        return found

    def forget(self) -> None:
        """Drop the remembered words; a Python worker outlives its tasks."""
        self._words = {}

    def decode(self, ids: list[int]) -> str:
        """The text that piece ids stand for."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", errors="replace")
        return text[1:] if self.strip and text.startswith(" ") else text


_coders: dict[bytes, PieceCoder] = {}


def _coder(model: bytes, threads: int) -> PieceCoder:
    """The coder of a model, built once per Python worker."""
    if model not in _coders:
        _coders[model] = PieceCoder(model, threads)
    return _coders[model]


def _threads(spark: SparkSession) -> int:
    return int(spark.sparkContext.getConf().get("spark.task.cpus", "1"))


def with_piece_ids(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each text's pieces; a column of that name is replaced.

    No begin or end marks are added. Null and empty texts have no pieces.
    """
    small_arrow_batches(docs.sparkSession)
    shared, threads = docs.sparkSession.sparkContext.broadcast(model), _threads(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared.value, threads)
        try:
            for texts in batches:
                found = coder.encode(texts.to_pylist())
                offsets = np.concatenate(([0], np.cumsum([len(ids) // 4 for ids in found]))).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
        finally:
            coder.forget()

    return docs.withColumn("piece_ids", encode(F.coalesce("text", F.lit(""))))


def with_decoded_text(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text that its ``piece_ids`` stand for; null ids give an empty text."""
    small_arrow_batches(docs.sparkSession)
    shared, threads = docs.sparkSession.sparkContext.broadcast(model), _threads(docs.sparkSession)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(shared.value, threads)
        flat, counts = ids.flatten().to_numpy(), pa.compute.list_value_length(ids).to_numpy()
        ends = np.cumsum(counts)
        return pa.array([coder.decode(flat[end - count:end].tolist()) for end, count in zip(ends, counts)], pa.string())

    return docs.withColumn("decoded", decode(F.coalesce("piece_ids", F.array().cast("array<int>"))))


def differing_texts(texts: list[str], model: bytes) -> list[str]:
    """The texts whose ids differ from those of the SentencePiece library itself."""
    import sentencepiece
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [text for text, ours, ids in zip(texts, PieceCoder(model).encode(texts), original.encode(texts))
            if np.frombuffer(ours, dtype=np.int32).tolist() != ids]


def read_model(path: str | None = None) -> bytes:
    """A model file; by default the one in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text of ``documents``, decode the ids again and say whether the text came back."""
    model = read_model()
    docs = with_piece_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return with_decoded_text(docs, model).select(
        "doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
