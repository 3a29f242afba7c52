"""Training of win networks from sums over all games, any number of networks in one pass.

The network is MLlib's: sigmoid layers, then a softmax over two outcomes, fitted
by L-BFGS to the mean cross-entropy.  A pass over the games gives every network
its loss and gradient at the weights it asks for, so eleven networks take as
many Spark jobs as one.  Tasks hold a batch of games and return sums; the games
stay where they are cached.  Layers are computed in single precision, sums over
games and the search in double.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Games multiplied at once, so that a layer's outputs stay in the processor's cache, and most games of a cached partition.
CHUNK, PARTITION = 512, 1_000_000
#: Share of the first loss that 20 steps must gain, and steps that the curvature is estimated from.
TOLERANCE, MEMORY = 1e-6, 10

Search = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]


@dataclass
class Scaling:
    """What a network's inputs are made from: values for missing ones, then (input - mean) * factor."""

    missing: np.ndarray
    mean: np.ndarray
    factor: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return (np.where(np.isnan(inputs), self.missing, inputs) - self.mean) * self.factor


def _layers(weights: np.ndarray, sizes: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and bias in ``weights``, which are in MLlib's order."""
    found, at = [], 0
    for before, after in zip(sizes, sizes[1:]):
        end = at + before * after
        found.append((weights[at:end].reshape(before, after), weights[end:end + after]))
        at = end + after
    return found


def loss_and_gradient(weights: np.ndarray, sizes: Sequence[int], inputs: np.ndarray, won: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed cross-entropy of the games and its gradient.

    Layers are computed in the precision of ``weights`` and ``inputs``, the loss in double precision.
    """
    layers, gradient, outputs = _layers(weights, sizes), np.empty_like(weights), [inputs]
    for matrix, bias in layers[:-1]:
        out = outputs[-1] @ matrix
        out += bias
        # the sigmoid, by way of the tangent, which numpy works out faster
        out *= 0.5
        np.tanh(out, out=out)
        out += 1
        out *= 0.5
        outputs.append(out)
    matrix, bias = layers[-1]
    last = outputs[-1] @ matrix + bias
    margin = np.subtract(last[:, 1], last[:, 0], dtype=float)
    loss = np.logaddexp(0, np.where(won > 0, -margin, margin)).sum()
    wrong = (np.tanh(margin / 2) + 1) / 2 - won
    delta = np.stack([-wrong, wrong], axis=1).astype(weights.dtype)
    changes = _layers(gradient, sizes)
    for i in reversed(range(len(layers))):
        np.matmul(outputs[i].T, delta, out=changes[i][0])
        delta.sum(0, out=changes[i][1])
        if i:
            delta = delta @ layers[i][0].T
            delta *= outputs[i]
            delta *= np.subtract(1, outputs[i], out=outputs[i])
    return float(loss), gradient


def _line_search(point: np.ndarray, loss: float, gradient: np.ndarray, direction: np.ndarray, step: float):
    """A step that meets the strong Wolfe conditions (Nocedal and Wright, algorithms 3.5 and 3.6), or None."""
    fall = gradient @ direction
    if not fall <= 0:
        return None

    def tried(t):
        at = point + t * direction
        value, slope = yield at
        return t, value, slope @ direction, at, slope

    def between(a, b):
        (left, f, df, *_), (right, g, dg, *_) = sorted((a, b), key=lambda x: x[0])
        d = df + dg - 3 * (f - g) / (left - right)
        root = np.sqrt(max(d * d - df * dg, 0.0))
        width, share = right - left, (dg + root - d) / ((dg - df + 2 * root) or np.inf)
        return min(max(right - width * share, left + 0.1 * width), left + 0.9 * width)

    enough = lambda x: x[1] <= loss + 1e-4 * x[0] * fall
    flat = lambda x: abs(x[2]) <= 0.9 * abs(fall)
    low, high = (0.0, loss, fall, point, gradient), None
    for i in range(10):
        now = yield from tried(step)
        if not np.isfinite(now[1]):
            step /= 2
            continue
        if not enough(now) or (i and now[1] >= low[1]):
            high = now
            break
        if flat(now):
            return now
        if now[2] >= 0:
            low, high = now, low
            break
        low, step = now, step * 1.5
    if high is None:
        return None
    for _ in range(10):
        now = yield from tried(between(low, high))
        if not enough(now) or now[1] >= low[1]:
            high = now
            continue
        if flat(now):
            return now
        if now[2] * (high[0] - low[0]) >= 0:
            high = low
        low = now
    return None


def _descent(steps: Sequence[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray) -> np.ndarray:
    """The direction of L-BFGS from the latest changes of point and gradient, newest last."""
    direction, shares = -gradient, []
    for moved, turned in reversed(steps):
        shares.append(moved @ direction / (moved @ turned))
        direction = direction - shares[-1] * turned
    if steps:
        moved, turned = steps[-1]
        direction = direction * (moved @ turned / (turned @ turned))
    for (moved, turned), share in zip(steps, reversed(shares)):
        direction = direction + (share - turned @ direction / (moved @ turned)) * moved
    return direction


def minimum(start: np.ndarray, max_iter: int) -> Search:
    """Look for the least loss: yields weights, is sent their loss and gradient, returns the best weights."""
    point = start
    loss, gradient = yield point
    first, recent, steps, done = loss, [np.inf], [], 0
    while done < max_iter and np.linalg.norm(gradient) > max(TOLERANCE * abs(loss), 1e-8):
        direction = _descent(steps, gradient)
        found = yield from _line_search(point, loss, gradient, direction, 1.0 if done else 1 / np.linalg.norm(direction))
        if found is None or found[0] * np.linalg.norm(gradient) < 1e-10:
            if not steps:
                break
            steps = []
            continue
        _, loss, _, at, slope = found
        steps = [*steps, (at - point, slope - gradient)][-MEMORY:]
        point, gradient, done = at, slope, done + 1
        recent = [*recent, loss][-20:]
        if max(recent) - loss <= TOLERANCE * first:
            break
    return point


def _sums(games: DataFrame, sizes: Sequence[int], points: Mapping[int, np.ndarray], scalings: Sequence[Scaling]) -> dict[int, tuple[float, np.ndarray]]:
    """Mean loss and gradient of each network at its point, from one pass over the games."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, loss = dict.fromkeys(points, 0), dict.fromkeys(points, 0.0)
        gradient, single = {k: np.zeros_like(x) for k, x in points.items()}, {k: x.astype(np.float32) for k, x in points.items()}
        for batch in batches:
            since, won = batch["since"].to_numpy(), batch["won"].to_numpy()
            inputs = batch["inputs"].flatten().to_numpy(zero_copy_only=False).reshape(-1, sizes[0])
            for k, point in single.items():
                # games are sorted by the first network that sees them
                seen = int(np.searchsorted(since, k, "right"))
                for at in range(0, seen, CHUNK):
                    part = slice(at, min(at + CHUNK, seen))
                    value, slope = loss_and_gradient(point, sizes, scalings[k](inputs[part]).astype(np.float32), won[part])
                    loss[k] += value
                    gradient[k] += slope
                count[k] += seen
        yield pa.record_batch([pa.array([*points], pa.int32()), pa.array([*count.values()], pa.int64()), pa.array([*loss.values()], pa.float64()),
                               pa.array([x.tobytes() for x in gradient.values()], pa.binary())], names=["network", "games", "loss", "gradient"])

    found = {k: [0, 0.0, np.zeros_like(x)] for k, x in points.items()}
    for k, *part in games.mapInArrow(run, "network int, games long, loss double, gradient binary").collect():
        total = found[k]
        total[0] += part[0]
        total[1] += part[1]
        total[2] += np.frombuffer(part[2])
    return {k: (loss / count, gradient / count) for k, (count, loss, gradient) in found.items()}


def _model(spark: SparkSession, sizes: Sequence[int], seed: int, weights: np.ndarray | None = None) -> MultilayerPerceptronClassificationModel:
    """MLlib's model with ``weights``, or with the ones that it starts from."""
    blank = spark.createDataFrame([(0.0, Vectors.dense([0.0] * sizes[0]))], ["label", "features"])
    given = {} if weights is None else {"initialWeights": Vectors.dense(weights)}
    return MultilayerPerceptronClassifier(layers=[*sizes], maxIter=0, seed=seed, **given).fit(blank)


def train_networks(
    games: DataFrame, since: Column, won: Column, inputs: Column, scalings: Sequence[Scaling], hidden: Sequence[int],
    max_iter: int, seed: int, keys: Sequence[str] = (),
) -> list[MultilayerPerceptronClassificationModel]:
    """Train a network for each of ``scalings``; number k sees the games whose ``since`` is at most k.

    With ``keys`` that tell games apart, the sums of a network don't depend on
    games that it doesn't see, down to the last digit.
    """
    spark, sizes = games.sparkSession, [len(scalings[0].mean), *hidden, 2]
    partitions = max(spark.sparkContext.defaultParallelism, games.count() // PARTITION)
    dealt = games.select(*keys, since.cast("int").alias("since"), won.cast("double").alias("won"), inputs.alias("inputs"))
    dealt = dealt.repartition(partitions, *keys).sortWithinPartitions("since", *keys).select("since", "won", "inputs").persist()
    start = _model(spark, sizes, seed).weights.toArray()
    searches = {k: minimum(start, max_iter) for k in range(len(scalings))}
    points, found = {k: next(x) for k, x in searches.items()}, {}
    while points:
        for k, seen in _sums(dealt, sizes, points, scalings).items():
            try:
                points[k] = searches[k].send(seen)
            except StopIteration as end:
                found[k] = end.value
                del points[k]
    dealt.unpersist()
    return [_model(spark, sizes, seed, found[k]) for k in sorted(found)]
