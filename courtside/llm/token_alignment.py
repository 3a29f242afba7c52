"""Alignment of two tokenizers' tokens over a corpus.

A byte-level BPE and a SentencePiece model cut the same text.  Where tokens of
both end at the same byte, those two tokens are linked; the places cut the text
into groups of tokens that cover the same bytes.  Each distinct text is
tokenised once, and its links count once for every copy of it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.memory import releasing
from courtside.llm.storage import written

#: How the byte-level tokenizer splits a text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its token that no text holds.
SPECIAL = {"<|endoftext|>"}
LONG_GAP = re.compile(r"\s{10000}")
#: Bytes of text aligned at once.
BYTES_AT_ONCE = 2_000_000
#: A text that makes up more than one in this many documents has its copies dealt over as many tasks.
HOT_SHARE = 500


def _byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(rest)}


class Aligner:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, folder: str) -> None:
        path = lambda name: os.path.join(folder, name)
        byte_of = _byte_of_char()
        self.slow = Tokenizer.from_file(path("byte_bpe_50k.json"))
        self.slow.encode_special_tokens = True
        vocabulary = self.slow.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in text): i for text, i in vocabulary.items() if text not in SPECIAL}
        # the same tokenizer in a library that is several times as fast, but can't split a text at a very long gap
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
        piece = self.second.id_to_piece
        self.bytes = (
            [text for text, _ in sorted(ranks.items(), key=itemgetter(1))],
            [bytes([int(piece(i)[3:5], 16)]) if self.second.is_byte(i) else piece(i).replace("▁", " ").encode() for i in range(self.second.get_piece_size())])
        self.sizes = tuple(np.array([len(x) for x in texts]) for texts in self.bytes)

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a text with a space before it; none if the bytes of either differ from it."""
        if not text:
            return [], []
        # the second tokenizer adds the space itself
        first = self.slow.encode(f" {text}", add_special_tokens=False).ids if LONG_GAP.search(text) else self.first.encode_ordinary(f" {text}")
        both = first, self.second.encode(text, num_threads=1)
        same = all(b"".join([known[x] for x in ids]) == f" {text}".encode() for known, ids in zip(self.bytes, both))
        return both if same else ([], [])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], np.ndarray]:
        """(first tokens, second tokens, groups, SHA-256 of the groups) of each text, and the links of all texts one after another.

        A text without tokens has '' as digest.  A link is the first tokenizer's
        id times the size of the second vocabulary plus the second one's id.
        """
        both = [self.tokens(x) for x in texts]
        counts = [np.array([len(x[k]) for x in both]) for k in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(x[k] for x in both), np.int64, counts[k].sum()) for k in (0, 1)]
        # texts follow each other without a gap, so the end of a text is an end in both
        ends = [np.cumsum(size[x]) for size, x in zip(self.sizes, ids)]
        _, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        links = ids[0][last[0]] * len(self.bytes[1]) + ids[1][last[1]]
        text_ends = [np.cumsum(x) for x in counts]
        groups = np.diff(np.searchsorted(last[0], text_ends[0]), prepend=0)
        text, stops = self.written(ids, last)
        # where each text's groups end, without the mark after the last one
        stops = np.concatenate([[0], stops])[text_ends[0] + text_ends[1]]
        digests = [hashlib.sha256(text[low : high - 1]).hexdigest() if high > low else "" for low, high in zip([0, *stops[:-1]], stops)]
        return *counts, groups, digests, links

    def written(self, ids: list[np.ndarray], last: list[np.ndarray]) -> tuple[bytes, np.ndarray]:
        """All groups as text, like ``1,2|3;4|5,6;``, and where each token's part of it ends.

        ``last`` has the positions of the tokens that end a group, for each tokenizer.
        """
        group = [np.searchsorted(x, np.arange(len(i))) for x, i in zip(last, ids)]
        before = [np.concatenate([[0], x + 1]) for x in last]
        place = np.arange(len(ids[0])) + before[1][group[0]], np.arange(len(ids[1])) + before[0][group[1] + 1]
        number, mark = np.empty(len(ids[0]) + len(ids[1]), np.int64), np.full(len(ids[0]) + len(ids[1]), ord(","), np.uint8)
        for k in (0, 1):
            number[place[k]] = ids[k]
            mark[place[k][last[k]]] = ord("|;"[k])
        digits = np.char.encode(np.arange(max(map(len, self.bytes))).astype(str)).view(np.uint8).reshape(-1, 5)[number]
        cells = np.hstack([digits, mark[:, None]])
        return cells[cells > 0].tobytes(), np.cumsum(np.count_nonzero(cells, axis=1))


@lru_cache(maxsize=1)
def load(folder: str) -> Aligner:
    """The tokenizers of a folder, built once for each worker."""
    return Aligner(folder)


def slices(batch: pa.RecordBatch, text_col: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``size`` bytes of text, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy())
    low = 0
    while low < len(batch):
        high = max(low + 1, int(np.searchsorted(ends, size + (ends[low - 1] if low else 0), side="right")))
        yield batch.slice(low, high - low)
        low = high


def align_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Tokenise and align each row of (text, copies): key, copies, n_a, n_b, n_groups, groups_sha256, links.

    ``key`` is the SHA-256 of the text and stands for it from here on.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load(folder)
        for batch in batches:
            for part in slices(batch, "text", BYTES_AT_ONCE):
                *counts, digests, links = aligner.align(part["text"].to_pylist())
                ends = np.concatenate([[0], np.cumsum(counts[2])])
                yield pa.record_batch([
                    part["key"], part["copies"], *(pa.array(x, pa.int64()) for x in counts), pa.array(digests, pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(links))],
                    names=["key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return texts.select(F.sha2("text", 256).alias("key"), "copies", "text").mapInArrow(
        releasing(run), "key string, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")


def link_counts(aligned: DataFrame, pieces: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(links in ascending order, how often each occurs in the corpus, whether no link of its second token occurs more often).

    Tokens that end at the same byte end alike, so one is the end of the other.
    A token has no more ends than bytes, which bounds the different links by the
    bytes of both vocabularies, some 600,000 here, whatever the size of the corpus.
    """
    found = aligned.select(F.explode("links").alias("link"), "copies").groupBy("link").agg(F.sum("copies").alias("count")).toPandas().sort_values("link")
    links, counts = found["link"].to_numpy(np.int64), found["count"].to_numpy(np.int64)
    highest = np.zeros(pieces, np.int64)
    np.maximum.at(highest, links % pieces, counts)
    return links, counts, counts == highest[links % pieces]


def weigh(aligned: DataFrame, counts: Broadcast) -> DataFrame:
    """Add n_links, n_best (links that are their second token's most frequent) and count_sum, and drop the links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = counts.value
        for batch in batches:
            ends = np.concatenate([[0], np.cumsum(batch["links"].value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
            place = np.searchsorted(known, batch["links"].flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[ends] for x in (best, count)]
            out = batch.drop_columns(["links", "copies"])
            for name, values in (("n_links", ends), ("n_best", sums[0]), ("count_sum", sums[1])):
                out = out.append_column(name, pa.array(np.diff(values), pa.int64()))
            yield out

    return aligned.mapInArrow(run, "key string, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long")


def align_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folder: str | None = None) -> DataFrame:
    """How the tokens of each document align: (id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    One row for each row of ``docs``, repeated rows and null ids included.
    ``folder`` holds the tokenizers' files, by default the one that
    TOKENIZER_DIR names.  The count of a pair of tokens is how many links of the
    whole corpus hold it.  A text that is null or empty, or that a tokenizer does
    not give back byte for byte, has no tokens: zeros, and '' as digest.
    """
    spark = docs.sparkSession
    folder = folder or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    aligned = written(align_texts(rows.groupBy("text").agg(F.count("*").alias("copies")), folder), "aligned-texts")
    counts = spark.sparkContext.broadcast(link_counts(aligned, len(load(folder).bytes[1])))
    measured = weigh(aligned, counts)
    # texts that make up a large share of the documents: never more than HOT_SHARE of them
    total = aligned.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    hot = [r[0] for r in aligned.where(F.col("copies") * HOT_SHARE > total).select("key").collect()]
    deal = lambda number: F.when(F.col("key").isin(hot), number).otherwise(F.lit(0)) if hot else F.lit(0)
    every = F.when(F.col("key").isin(hot), F.sequence(F.lit(0), F.lit(HOT_SHARE - 1))).otherwise(F.array(F.lit(0))) if hot else F.array(F.lit(0))
    copies = rows.select("id", F.sha2("text", 256).alias("key")).withColumn("part", deal((F.rand(1) * HOT_SHARE).cast("int")))
    return copies.join(measured.withColumn("part", F.explode(every)), ["key", "part"]).select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def alignment_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document align, see ``align_corpus``."""
    return align_corpus(spark.read.parquet(f"{data_dir}/documents.parquet"))
