"""Text quality learned from trusted texts and unlabelled ones.

Only good texts are known for certain; every other text may be good or bad.
The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning, with the share of good texts estimated from the corpus.  With the squared
loss that risk depends on the data only through means of products of two
features, so one pass over all texts gathers all that fitting needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import written
from courtside.llm.words import shingle_hashes, word_hashes

#: Kinds of bytes whose shares of a text are measured; all other bytes, those of other scripts too, are letters.
KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'\"()-",
    "call": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line": b"\n",
    "control": bytes(x for x in range(32) if x not in b"\t\n\r") + b"\x7f",
}
#: Measures of a text, each between 0 and 1.
MEASURES = (*KINDS, "word_length", "words", "same_word", "same_words")
#: Places where the effect of a measure may bend; it is a straight line between them.
KNOTS = np.array([0, 0.003, 0.01, 0.03, 0.1, 0.2, 0.4, 0.7, 1])
#: Weight of the penalty on squared weights.
RIDGE = 1e-4
#: Bins of the scores that the share of good texts is estimated from.
BINS = 500

_KIND = np.zeros(256, np.int64)
for _number, _bytes in enumerate(KINDS.values(), 1):
    _KIND[list(_bytes)] = _number


def measures(text: str | None) -> np.ndarray:
    """The MEASURES of a whole text; all zero for a null or empty one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = word_hashes(text)
    if not len(words):
        return np.zeros(len(MEASURES))
    kinds = np.bincount(_KIND[raw], minlength=len(KINDS) + 1)[1:] / len(raw)
    threes = np.sort(shingle_hashes(words, 3))
    return np.array([
        *kinds, min(1.0, len(raw) / len(words) / 40), min(1.0, np.log2(1 + len(words)) / 20),
        np.count_nonzero(words[1:] == words[:-1]) / len(words), np.count_nonzero(threes[1:] == threes[:-1]) / len(threes)])


def features(measured: np.ndarray) -> np.ndarray:
    """1 and, for each measure, its nearness to each knot: (rows, 1 + measures * knots)."""
    at = np.clip(np.searchsorted(KNOTS, measured, side="right") - 1, 0, len(KNOTS) - 2)
    share = (measured - KNOTS[at]) / (KNOTS[at + 1] - KNOTS[at])
    out = np.zeros((*measured.shape, len(KNOTS)))
    np.put_along_axis(out, at[..., None], 1 - share[..., None], axis=2)
    np.put_along_axis(out, at[..., None] + 1, share[..., None], axis=2)
    return np.hstack([np.ones((len(measured), 1)), out.reshape(len(measured), -1)])


@dataclass
class Moments:
    """Means of all products of two features, over the trusted texts and over all texts."""

    trusted: np.ndarray
    every: np.ndarray
    n_trusted: int
    n_every: int

    def separator(self) -> np.ndarray:
        """Weights that best tell trusted texts from all texts; they order texts and need no share of good ones."""
        both = self.trusted + self.every
        return np.linalg.solve(both + RIDGE * np.eye(len(both)), self.trusted[0] - self.every[0])


def fit(moments: Moments, prior: float, steps: int = 2000) -> np.ndarray:
    """Weights with the least non-negative unbiased risk, for good texts making up ``prior`` of all.

    The risk on bad texts is that of all texts, taken as bad, less that of the
    good ones among them.  Its estimate can fall below zero only by
    overfitting; there the weights go back until it does not.
    """
    p, u = moments.trusted, moments.every
    ridge = RIDGE * np.eye(len(u))
    weights = np.linalg.solve(u + ridge, 2 * prior * p[0] - u[0])
    taken_as_bad = lambda m, w: (1 + 2 * w @ m[0] + w @ m @ w) / 4
    for step in range(steps):
        bad_risk = taken_as_bad(u, weights) - prior * taken_as_bad(p, weights)
        if bad_risk >= 0:
            slope = 2 * (u + ridge) @ weights + 2 * u[0] - 4 * prior * p[0]
        else:
            slope = -2 * (u[0] + u @ weights - prior * (p[0] + p @ weights))
        change = 0.2 / (1 + step / 50) * np.linalg.solve(u + p + ridge, slope)
        if bad_risk >= 0 and np.abs(change).max() < 1e-9:
            break
        weights = weights - change
    return weights


def share_of_good(trusted: np.ndarray, every: np.ndarray) -> float:
    """Estimate the share of good texts from counts of scores in ascending bins.

    Above any score, all texts hold at least that share of what the trusted ones hold, and no more where
    only good texts are.  The least ratio, with an allowance for chance, is the estimate.
    """
    if not trusted.sum() or not every.sum():
        return 0.5
    above = lambda counts: np.cumsum(counts[::-1]) / counts.sum()
    chance = np.sqrt(np.log(40) / 2 / trusted.sum()) + np.sqrt(np.log(40) / 2 / every.sum())
    held = above(trusted)
    some = held > 0
    ratio = above(every)[some] / held[some]
    best = np.argmin(ratio + chance / held[some])
    return float(np.clip(ratio[best], 0.01, 0.99))


@dataclass
class Model:
    """Weights of the features and the share of good texts they were fitted for."""

    weights: np.ndarray
    prior: float

    def scores(self, measured: np.ndarray) -> np.ndarray:
        """Estimated probability that a text is good."""
        return np.clip((1 + features(measured) @ self.weights) / 2, 0, 1)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text_col`` by the measures of the text, an array of doubles."""
    names = [c for c in docs.columns if c != text_col]
    kept = docs.select(F.struct(*names).alias("row") if names else F.lit(0).alias("row"), F.col(text_col).alias("text"))
    schema = kept.select("row", F.array(F.lit(0.0)).alias("measures")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([measures(x.as_py()) for x in batch["text"]]) if len(batch) else np.zeros(0)
            ends = pa.array(np.arange(len(batch) + 1) * len(MEASURES), pa.int32())
            yield pa.record_batch([batch["row"], pa.ListArray.from_arrays(ends, pa.array(found))], names=["row", "measures"])

    return kept.mapInArrow(run, schema).select(*(F.col("row")[c].alias(c) for c in names), F.col("measures").alias(text_col))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), len(MEASURES))


def _sums(rows: DataFrame, kind: str, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows of (cell, trusted, every) by cell; there are ``count`` cells, however many rows."""
    found = rows.groupBy("cell").agg(F.sum("trusted"), F.sum("every")).collect()
    out = np.zeros((2, count), kind)
    for cell, *sums in found:
        out[:, cell] = sums
    return out[0], out[1]


def learn(measured: DataFrame, trusted: Column, measures_col: str = "text") -> Model:
    """Fit a model on rows made by ``measure``; ``trusted`` tells which of them are known to be good.

    All rows count as unlabelled, the trusted ones too.  Without a trusted row
    every text gets the score 0.5.
    """
    rows = measured.select(F.coalesce(trusted, F.lit(False)).alias("good"), F.col(measures_col).alias("measures"))
    size = 1 + len(MEASURES) * len(KNOTS)

    def cells(trusted: np.ndarray, every: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.arange(every.size), pa.int32()), pa.array(trusted.ravel()), pa.array(every.ravel())], names=["cell", "trusted", "every"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, every = np.zeros((size, size)), np.zeros((size, size))
        for batch in batches:
            found, good = features(_matrix(batch["measures"])), batch["good"].to_numpy(zero_copy_only=False)
            every += found.T @ found
            trusted += found[good].T @ found[good]
        yield cells(trusted, every)

    p, u = (x.reshape(size, size) for x in _sums(rows.mapInArrow(products, "cell int, trusted double, every double"), "f8", size**2))
    if not p[0, 0]:
        return Model(np.zeros(size), 0.5)
    moments = Moments(p / p[0, 0], u / u[0, 0], int(p[0, 0]), int(u[0, 0]))
    order = moments.separator()

    def score_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trusted, every = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
        for batch in batches:
            place = ((np.tanh(features(_matrix(batch["measures"])) @ order) + 1) / 2 * (BINS - 1)).astype(np.int64)
            every += np.bincount(place, minlength=BINS)
            trusted += np.bincount(place[batch["good"].to_numpy(zero_copy_only=False)], minlength=BINS)
        yield cells(trusted, every)

    prior = share_of_good(*_sums(rows.mapInArrow(score_counts, "cell int, trusted long, every long"), "i8", BINS))
    return Model(fit(moments, prior), prior)


def score(measured: DataFrame, model: Model, measures_col: str = "text") -> DataFrame:
    """Replace the measures by ``score``, the probability that the text is good."""
    @F.pandas_udf("double")
    def of(column):
        return column.__class__(model.scores(np.stack(column)) if len(column) else np.zeros(0), dtype="float64")

    return measured.withColumn("score", of(F.col(measures_col))).drop(measures_col)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row's label is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_of_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from ``threshold`` on)."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    measured = written(measure(read("documents").select("doc_id", "text")), "text-measures")
    good = read("labels").where((F.col("quality") == 1) & ~held_out()).select("doc_id", F.lit(True).alias("good")).distinct()
    model = learn(measured.join(good, "doc_id", "left"), F.col("good"))
    done = score(measured, model)
    return done.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
