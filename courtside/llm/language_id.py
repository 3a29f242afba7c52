"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in windows, forwards and backwards,
labels every position with a probability for each language, and a document's
probabilities are the means over all of its positions.  It is trained here, in
numpy, by backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import keeps_columns
from courtside.llm.memory import releasing

#: Bytes of a window, windows labelled at once.
WINDOW, ROWS = 128, 2048
UNDETERMINED = "und"
#: Mean probability of being no language from which a document is rejected.
REJECT_FROM = 0.95


@dataclass
class ByteNetwork:
    """Weights of the network; direction 0 reads forwards, 1 backwards.

    Gates are ordered update, reset, candidate.  ``read`` maps a byte to its
    share of the three gates, ``carry`` the previous state to its share.
    """

    labels: list[str]
    hidden: int = 8
    seed: int = 7
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            rng, h = np.random.default_rng(self.seed), self.hidden
            draw = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
            self.weights = {"read": draw(0.3, 2, 256, 3 * h), "carry": draw(h**-0.5, 2, h, 3 * h),
                            "out": draw(h**-0.5, 2, h, len(self.labels)), "bias": np.zeros(len(self.labels), np.float32)}

    def _step(self, bytes_at: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """One step of both directions; bytes_at (2, rows) has 256 added for the backward one."""
        h, w = self.hidden, self.weights
        given = np.take(w["read"].reshape(512, -1), bytes_at, axis=0)
        carried = np.matmul(state, w["carry"])
        gates = given[..., : 2 * h] + carried[..., : 2 * h]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[..., :h], gates[..., h:]
        memory = carried[..., 2 * h :]
        candidate = memory * reset
        candidate += given[..., 2 * h :]
        np.tanh(candidate, out=candidate)
        new = state - candidate
        new *= update
        new += candidate
        return new, update, reset, candidate, memory

    def positions(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (position, label, window) of each byte of ``windows`` (window, position)."""
        count, length = windows.shape
        both = np.empty((length, 2, count), np.int64)
        both[:, 0] = windows.T
        both[:, 1] = windows.T[::-1] + np.int64(256)
        state = np.zeros((2, count, self.hidden), np.float32)
        scores = np.empty((length, len(self.labels), count), np.float32)
        scores[:] = self.weights["bias"][:, None]
        out = np.ascontiguousarray(self.weights["out"].transpose(0, 2, 1))
        # the step of _step with each gate in an array of its own, which numpy runs through twice as fast;
        # a logistic gate is (1 + tanh(x / 2)) / 2, with the halves moved into the weights where they can be
        half = np.repeat(np.array([0.5, 0.5, 1], np.float32), self.hidden)
        read = [np.ascontiguousarray(x) for x in np.split(self.weights["read"].reshape(512, -1) * half, 3, axis=1)]
        carry = [np.ascontiguousarray(x) for x in np.split(self.weights["carry"] * np.float32(0.5), 3, axis=2)]
        for t in range(length):
            update, reset, given = (np.take(x, both[t], axis=0) for x in read)
            update += np.matmul(state, carry[0])
            np.tanh(update, out=update)
            reset += np.matmul(state, carry[1])
            np.tanh(reset, out=reset)
            reset += 1
            candidate = np.matmul(state, carry[2])
            candidate *= reset
            candidate += given
            np.tanh(candidate, out=candidate)
            update += 1
            update *= 0.5
            state -= candidate
            state *= update
            state += candidate
            ahead, back = np.matmul(out, state.transpose(0, 2, 1))
            scores[t] += ahead
            scores[length - 1 - t] += back
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all real positions, and its gradient by backpropagation through time."""
        count, length = windows.shape
        h, w = self.hidden, self.weights
        both = np.stack([windows.T.astype(np.int64), windows.T[::-1] + np.int64(256)], axis=1)
        states, kept = [np.zeros((2, count, h), np.float32)], []
        for t in range(length):
            new, *rest = self._step(both[t], states[-1])
            states.append(new)
            kept.append(rest)
        ahead = np.stack([s[0] for s in states[1:]])
        back = np.stack([s[1] for s in states[:0:-1]])
        scores = ahead @ w["out"][0] + back @ w["out"][1] + w["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        scores /= scores.sum(axis=2, keepdims=True)
        real = (np.arange(length)[:, None] < lengths).astype(np.float32)
        total = real.sum()
        loss = float(-(np.log(scores[:, np.arange(count), wanted] + 1e-9) * real).sum() / total)
        error = scores
        error[:, np.arange(count), wanted] -= 1
        error *= (real / total)[..., None]
        out = {name: np.zeros_like(x) for name, x in w.items()}
        out["out"][0] = np.tensordot(ahead, error, ([0, 1], [0, 1]))
        out["out"][1] = np.tensordot(back, error, ([0, 1], [0, 1]))
        out["bias"] = error.sum(axis=(0, 1))
        by_state = np.stack([error @ w["out"][0].T, (error @ w["out"][1].T)[::-1]], axis=1)
        flow = np.zeros((2, count, h), np.float32)
        read = out["read"].reshape(512, -1)
        for t in range(length - 1, -1, -1):
            before, (update, reset, candidate, memory) = states[t], kept[t]
            flow += by_state[t]
            d_candidate = flow * (1 - update) * (1 - candidate**2)
            d_update = flow * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * memory * reset * (1 - reset)
            given = np.concatenate([d_update, d_reset, d_candidate], axis=2)
            carried = np.concatenate([d_update, d_reset, d_candidate * reset], axis=2)
            np.add.at(read, both[t].ravel(), given.reshape(2 * count, -1))
            out["carry"] += np.matmul(before.transpose(0, 2, 1), carried)
            flow = flow * update + np.matmul(carried, w["carry"].transpose(0, 2, 1))
        return loss, out

    def fit(self, windows: np.ndarray, lengths: np.ndarray, wanted: np.ndarray, steps: int, rows: int = 512) -> None:
        """Adam with a falling rate and clipped gradients on random batches of ``rows`` windows."""
        rng = np.random.default_rng(self.seed)
        mean = {name: np.zeros_like(x) for name, x in self.weights.items()}
        square = {name: np.zeros_like(x) for name, x in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.integers(len(windows), size=min(rows, len(windows)))
            _, slopes = self.gradients(windows[pick], lengths[pick], wanted[pick])
            norm = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
            rate = 0.03 * (1 - 0.95 * step / steps)
            for name, slope in slopes.items():
                slope = slope / max(1.0, norm)
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                self.weights[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-7)

    def documents(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, mean probabilities over all positions, and the share of positions given each label."""
        sizes = np.array([len(x) for x in texts], dtype=np.int64)
        parts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        lengths = np.minimum(WINDOW, sizes[owner] - place * WINDOW)
        padded = np.frombuffer(b"".join(x + bytes(-len(x) % WINDOW) for x in texts), np.uint8).reshape(-1, WINDOW)
        sums = np.zeros((2, len(texts), len(self.labels)))
        for low in range(0, len(owner), ROWS):
            part = slice(low, low + ROWS)
            found = self.positions(padded[part])
            real = np.arange(WINDOW)[:, None] < lengths[part]
            found *= real[:, None]
            np.add.at(sums[0], owner[part], found.sum(axis=0).T)
            votes = (found == found.max(axis=1, keepdims=True)) & real[:, None]
            np.add.at(sums[1], owner[part], np.count_nonzero(votes, axis=0).T)
        return tuple(sums / np.maximum(sizes, 1)[:, None])


def no_language(count: int, size: int, seed: int = 7) -> list[bytes]:
    """``count`` strings of ``size`` bytes that are in no language.

    In turn: random letters with and without spaces, hexadecimal digits, base64, and rows of one key or two.
    """
    rng = np.random.default_rng(seed)
    small, hexadecimal = "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
    draw = lambda letters: "".join(rng.choice(list(letters), size))
    kinds = (
        lambda: draw(small + small.upper()),
        lambda: draw(small + " " * 5),
        lambda: draw(hexadecimal),
        lambda: draw(small + small.upper() + "0123456789+/"),
        lambda: draw(rng.choice(list(small + ";,./ "), 2)),
    )
    return [kinds[i % len(kinds)]().encode() for i in range(count)]


def train(
    labelled: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int = 400, steps: int = 160,
    excerpt: int = 2000, reject: bool = False,
) -> ByteNetwork:
    """Fit a network on at most ``per_label`` rows of each label, chosen by a hash of the id.

    Of each chosen text at most ``excerpt`` characters are read, from a place given by the hash.
    With ``reject`` it also learns the label ``und``, from made-up strings that are in no language.
    """
    rows = labelled.where(F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    labels = sorted(counts)
    if not labels:
        return ByteNetwork([])
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000))
    share = F.create_map(*(x for k in labels for x in (F.lit(k), F.lit(min(1e6, 1.3e6 * per_label / counts[k])))))
    start = F.pmod(F.xxhash64(F.lit("place"), id_col), F.greatest(F.length(text_col) - excerpt, F.lit(1))) + 1
    sample = (
        rows.where(draw < share[F.col(label_col)])
        .select(F.col(label_col).alias("label"), draw.alias("draw"), F.substring(F.col(text_col), start.cast("int"), F.lit(excerpt)).alias("text"))
        .toPandas().sort_values(["label", "draw", "text"]).groupby("label").head(per_label)
    )
    windows, lengths, wanted = [], [], []
    for label, text in zip(sample["label"], sample["text"]):
        raw = text.encode("utf-8", "replace")
        for low in range(0, len(raw), WINDOW * 4):
            part = raw[low : low + WINDOW // 2]
            windows.append(np.frombuffer(part.ljust(WINDOW // 2, b"\0"), np.uint8))
            lengths.append(len(part))
            wanted.append(labels.index(label))
    if reject:
        labels = [*(x for x in labels if x != UNDETERMINED), UNDETERMINED]
        wanted = [labels.index(x) for x in (sorted(counts)[k] for k in wanted)]
        for raw in no_language(3 * per_label, WINDOW // 2):
            windows.append(np.frombuffer(raw, np.uint8))
            lengths.append(len(raw))
            wanted.append(len(labels) - 1)
    # every label weighs the same, whatever its share of the rows
    wanted = np.array(wanted)
    most = np.bincount(wanted).max()
    even = np.concatenate([np.resize(np.flatnonzero(wanted == k), most) for k in range(len(labels)) if (wanted == k).any()])
    network = ByteNetwork(labels)
    network.fit(np.stack(windows)[even], np.array(lengths)[even], wanted[even], steps)
    return network


def has_letter(text_col: str) -> Column:
    """Whether a text has a letter of any script; false for a null text."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


@keeps_columns
def predict(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (its mean probability) and position_share (positions labelled so) to ``docs``.

    Every byte of every text is read.  A null text, or one without a letter,
    gets ``und`` with score 0, as does every text if nothing was learned.
    Columns of these names are replaced.
    """
    labels = network.labels

    def label(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            raw = [x.encode("utf-8", "replace") if x else b"" for x in texts]
            out, low = [], 0
            while low < len(raw):  # a few megabytes of text at a time
                high, size = low, 0
                while high < len(raw) and (high == low or size + len(raw[high]) < 4_000_000):
                    size += len(raw[high])
                    high += 1
                means, shares = network.documents(raw[low:high])
                best = means.argmax(axis=1)
                rows = np.arange(len(best))
                out.append(pd.DataFrame({"lang_pred": [labels[k] for k in best], "score": means[rows, best].clip(0, 1),
                                         "position_share": shares[rows, best]}))
                low = high
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"lang_pred": [], "score": [], "position_share": []})

    kind = "lang_pred string, score double, position_share double"
    if labels:
        found = F.pandas_udf(releasing(label), kind)(F.col(text_col))
    else:
        found = F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")
    known = has_letter(text_col) & F.lit(bool(labels))
    return (
        docs.withColumn("_found", found)
        .withColumn("lang_pred", F.when(known, F.col("_found.lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(known, F.col("_found.score")).otherwise(0.0))
        .withColumn("position_share", F.when(known, F.col("_found.position_share")).otherwise(0.0))
        .drop("_found")
    )


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: one in three, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, position_share."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train(docs.where(~held_out()), "doc_id", "text", "lang")
    return predict(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")


def keep_identified(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The documents whose text is in some language; columns stay as they are.

    Texts without a letter go, and so do those that the network takes for no
    language with a probability of REJECT_FROM or more: random letters, keys, dumps.
    Without a single labelled text there is nothing to learn from, and every text with a letter stays.
    """
    network = train(docs, id_col, text_col, label_col, reject=True)
    if not network.labels:
        return docs.where(has_letter(text_col))
    named = [F.col(f"_doc.`{c}`").alias(c) for c in docs.columns]
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text_col).alias("_text"))
    rejected = (F.col("lang_pred") == UNDETERMINED) & (F.col("score") >= REJECT_FROM)
    return predict(rows, network, "_text").where(has_letter("_text") & ~rejected).select(*named)
