"""SentencePiece encoding and decoding with the tokenizers library.

A SentencePiece model file is parsed here and rebuilt as a tokenizer of that
library, which encodes batches of texts with several threads: its normaliser,
the space marker, the scores (unigram) or the merges they order (BPE), and the
fallback to bytes.  ``check_parity`` compares it with the original library.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from operator import ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from courtside.llm.memory import releasing

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
#: A word of normalised text with the space before it.
WORDS = f"{MARK}+[^{MARK}]*|[^{MARK}]+"
#: Bytes of text encoded at once; of their words, each distinct one is encoded once.
BYTES_AT_ONCE = 1_000_000
#: Memory for the pieces of words that a worker remembers from one batch to the next, in bytes; it forgets them all
#: beyond that.  Each word takes ENTRY bytes besides its characters and ids.
REMEMBERED, ENTRY = 50_000_000, 300
#: Words that go to the library at once, whose answers take a few kilobytes each.
WORDS_AT_ONCE = 2_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a model file says, as far as encoding and decoding need it."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    space_first: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.char_map = rules.get(2, b"")
                model.space_first = bool(rules.get(3, 1))
                model.squeeze_spaces = bool(rules.get(4, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """The pairs of pieces that make another piece, best score first."""
        usable = {text for text, _, kind in self.pieces if kind in (NORMAL, USER)}
        ranked = sorted((x for x in self.pieces if x[2] in (NORMAL, USER)), key=lambda x: -x[1])
        return [(text[:k], text[k:]) for text, _, _ in ranked for k in range(1, len(text)) if text[:k] in usable and text[k:] in usable]

    def by_word(self) -> bool:
        """Whether no piece goes on after a word's end, so that each word gets its pieces for itself."""
        return not any(MARK in text.lstrip(MARK) for text, _, _ in self.pieces)

    def tokenizer(self) -> Tokenizer:
        texts = [text for text, _, _ in self.pieces]
        unknown = next((i for i, x in enumerate(self.pieces) if x[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            # control, unused and byte pieces are never found in a text
            low = min((s for _, s, _ in self.pieces), default=0.0) - 1e4
            scores = [(t, s if k in (NORMAL, USER) else low) for t, s, k in self.pieces]
            made = Tokenizer(models.Unigram(scores, unknown, byte_fallback=self.byte_fallback))
        elif self.kind == BPE:
            made = Tokenizer(models.BPE(
                {t: i for i, t in enumerate(texts)}, self.merges(), fuse_unk=True,
                unk_token=None if unknown is None else texts[unknown], byte_fallback=self.byte_fallback))
        else:
            raise ValueError("only unigram and BPE models are supported")
        steps = [normalizers.Precompiled(self.char_map)] if self.char_map else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.space_first else []
        made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.by_word():
            made.pre_tokenizer = pre_tokenizers.Split(Regex(WORDS), "isolated")
        strip = [decoders.Strip(" ", 1, 0)] if self.space_first else []
        made.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        return made


class Encoder:
    """Encodes many texts at once: normalises them, and encodes each distinct word of the batch one time."""

    def __init__(self, data: bytes) -> None:
        model = PieceModel.parse(data)
        self.tokenizer = model.tokenizer()
        self.words = re.compile(WORDS if model.by_word() else r"(?s).+").findall
        #: the same pieces for text that is normalised already, and back
        self.inner = Tokenizer.from_str(self.tokenizer.to_str())
        self.inner.normalizer = self.inner.pre_tokenizer = None
        self.inner.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
        #: word -> (its ids as bytes, which take a fifth of the memory of a list; whether they decode to something else)
        self.known: dict[str, tuple[bytes, bool]] = {}
        self.held = 0
        self.plain = not model.char_map and not model.squeeze_spaces and model.space_first

    def normalise(self, text: str) -> str:
        if self.plain:
            return f"{MARK}{text.replace(' ', MARK)}" if text else ""
        return self.tokenizer.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """(ids of each text, whether they decode to the text)."""
        normal = [self.normalise(x) for x in texts]
        parts = [self.words(x) for x in normal]
        ends = np.cumsum([0, *map(len, parts)])
        words = pa.array(chain.from_iterable(parts), pa.large_string()).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new = [x for x in distinct if x not in self.known]
        for low in range(0, len(new), WORDS_AT_ONCE):
            part = new[low : low + WORDS_AT_ONCE]
            new_ids = [x.ids for x in self.inner.encode_batch_fast(part, add_special_tokens=False)]
            back = self.inner.decode_batch(new_ids, skip_special_tokens=False)
            self.known.update(zip(part, zip((array("i", x).tobytes() for x in new_ids), map(ne, part, back))))
            self.held += sum(ENTRY + 4 * (len(x) + len(ids)) for x, ids in zip(part, new_ids))
        ids, differ = zip(*map(self.known.__getitem__, distinct)) if distinct else ((), ())
        place = words.indices.to_numpy(zero_copy_only=False)
        wrong = np.concatenate([[0], np.cumsum(np.array(differ, dtype=np.int64)[place])])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        counts = np.concatenate([[0], np.cumsum(sizes[place])])
        by_word = pa.ListArray.from_arrays(pa.array([0, *np.cumsum(sizes)], pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
        flat = by_word.take(words.indices).flatten()
        # a mark that stands in the text itself decodes to a space
        same = [MARK not in text and (self.plain or norm == f"{MARK}{text.replace(' ', MARK)}"[not text :]) for text, norm in zip(texts, normal)]
        return pa.ListArray.from_arrays(pa.array(counts[ends], pa.int32()), flat), (wrong[ends[1:]] == wrong[ends[:-1]]) & np.array(same, bool)


@lru_cache(maxsize=2)
def load(data: bytes) -> Encoder:
    """The encoder of a model file's content, built once for each worker."""
    return Encoder(data)


def check_parity(data: bytes, texts: Iterable[str]) -> None:
    """Raise ValueError if any text gets other ids, or decodes otherwise, than in the sentencepiece library."""
    texts = list(texts)
    theirs = sentencepiece.SentencePieceProcessor(model_proto=data)
    ours = load(data)
    for text, ids, found in zip(texts, theirs.encode(texts), ours.encode(texts)[0].to_pylist()):
        if found != ids or ours.tokenizer.decode(ids, skip_special_tokens=False) != theirs.decode(ids):
            raise ValueError(f"encoding differs from sentencepiece for {text[:80]!r}")


#: Texts that every model is compared on before it is used: spaces, line breaks, scripts, marks of its own, rare characters.
PROBES = ("", " ", "a", " two  spaces ", "line\nbreak\ttab", "<s> </s> <unk> <0x41>", f"{MARK}mark", "É ê ß ñ Ж 中文 ́", "🙂‍🙂 ﬁ  x", "aaaaaaaaaa 1234567890")


def encode(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Add ids (array<int>), n_tokens and round_trip to ``docs``; columns of these names are replaced.

    round_trip tells whether decoding the ids gives the text back, which a
    model that normalises or lacks characters need not do.  Null texts are
    empty and have no ids.  Whole texts are encoded.
    """
    check_parity(model, PROBES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # as many threads as the task has cores: see spark.task.cpus
        os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))
        encoder = load(model)
        for batch in batches:
            low, sizes = 0, pc.fill_null(pc.binary_length(batch[text_col]), 0).to_pylist()
            while low < len(sizes):
                high, size = low, 0
                while high < len(sizes) and (high == low or size + sizes[high] < BYTES_AT_ONCE):
                    size += sizes[high]
                    high += 1
                ids, same = encoder.encode([x or "" for x in batch[text_col][low:high].to_pylist()])
                out = batch.slice(low, high - low)
                for name, column in (("ids", ids), ("n_tokens", pc.list_value_length(ids)), ("round_trip", pa.array(same))):
                    out = out.append_column(name, column)
                yield out
                low = high

    new = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("n_tokens", T.IntegerType()), T.StructField("round_trip", T.BooleanType())]
    rows = docs.drop(*(x.name for x in new))
    return rows.mapInArrow(releasing(run), T.StructType([*rows.schema.fields, *new]))


def decode(rows: DataFrame, model: bytes, ids_col: str = "ids") -> DataFrame:
    """Add text, decoded from ``ids_col``, to ``rows``; null ids give a null text, a column text is replaced."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load(model).tokenizer
        for batch in batches:
            ids = batch[ids_col].to_pylist()
            texts = tokenizer.decode_batch([x or [] for x in ids], skip_special_tokens=False)
            yield batch.append_column("text", pa.array([None if x is None else t for x, t in zip(ids, texts)], pa.string()))

    rows = rows.drop("text")
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("text", T.StringType())]))


def public_model(folder: str | None = None) -> bytes:
    """The content of the BPE model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, ids, n_tokens, round_trip."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, public_model()).drop("text")
