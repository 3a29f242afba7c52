"""Documents that contain benchmark items, found by SimHash windows.

Every run of words as long as an item is a window.  Its SimHash is compared with
those of the items of that length, and the ones within RADIUS bits are verified
by the similarity of weighted shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.memory import releasing
from courtside.llm.words import shingle_hashes, word_hashes

#: Similarity of shingles that is enough, in percent, and words in a shingle.
PERCENT, WIDTH = 75, 5
#: Differing bits of two fingerprints that are verified.  At 75 percent similarity windows differ in 7 to 11
#: bits on average, with a deviation of 3, most where the end of a long item is cut off; unrelated ones in 32.
RADIUS = 20
#: Blocks that a fingerprint is cut into.  Of two fingerprints within the radius, one block at least differs in no
#: more than its share of the bits.
BLOCKS, BLOCK_VALUES = 4, 1 << 16
#: Items that one pass over the documents looks for, and words of text handled at once.
ITEMS_PER_PASS, WORDS_AT_ONCE = 1_000, 500_000
#: Slots of the tables that tell whether a word, a pair or a shingle occurs in any item.
_SLOT_BITS = 22


def fingerprints(features: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of each run of ``length`` features: a bit is set where most of them have it set.

    The features are pairs of neighbouring words.  Single words would do worse:
    the most common ones make unrelated windows alike.
    """
    out = []
    for part in np.array_split(starts, 1 + len(starts) * length // 100_000):
        bits = np.unpackbits(features[part[:, None] + np.arange(length)].view(np.uint8).reshape(len(part), length, 8), axis=2)
        out.append(np.packbits(2 * bits.sum(axis=1, dtype=np.int32) > length, axis=1).view(np.uint64).ravel())
    return np.concatenate(out)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard: shingles count as often as they occur."""
    both = sum((a & b).values())
    return both / (sum(a.values()) + sum(b.values()) - both)


class ItemIndex:
    """The items of one pass: their words, lengths and fingerprints."""

    def __init__(self, texts: list[str]) -> None:
        self.words = [word_hashes(x) for x in texts]
        self.lengths = np.array([len(x) for x in self.words], dtype=np.int64)
        self.shingles = [Counter(shingle_hashes(x, WIDTH).tolist()) for x in self.words]
        self.known = {width: np.zeros(1 << _SLOT_BITS, bool) for width in (1, 2, WIDTH)}
        for width, known in self.known.items():
            for words in self.words:
                known[shingle_hashes(words, width) >> np.uint64(64 - _SLOT_BITS)] = True
        self.prints = np.array([fingerprints(x, np.zeros(1, np.int64), len(x))[0] if len(x) else 0 for x in (shingle_hashes(x, 2) for x in self.words)], dtype=np.uint64)
        self.of_length = {n: np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths[self.lengths > 0]).tolist()}
        # for each block and each value it can have, a bit for each item whose own block is near enough
        values, own = np.arange(BLOCK_VALUES, dtype=np.uint16), self.prints.view(np.uint16).reshape(-1, BLOCKS)
        self.near = np.stack([
            np.packbits(np.stack([np.bitwise_count(values ^ x) <= RADIUS // BLOCKS for x in own[:, k]], axis=1), axis=1) if len(own) else np.zeros((BLOCK_VALUES, 0), np.uint8)
            for k in range(BLOCKS)])

    def within_radius(self, prints: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (position in ``prints``, item of ``length`` words) whose fingerprints differ in at most RADIUS bits."""
        wanted = np.packbits(self.lengths == length)
        columns = np.flatnonzero(wanted)
        near = np.zeros((len(prints), len(columns)), np.uint8)
        for block, values in zip(self.near, prints.view(np.uint16).reshape(-1, BLOCKS).T):
            near |= block[values[:, None], columns]
        at, cell = np.nonzero(near & wanted[columns])
        bit = np.unpackbits((near & wanted[columns])[at, cell][:, None], axis=1)
        some, place = np.nonzero(bit)
        at, item = at[some], 8 * columns[cell[some]] + place
        close = np.bitwise_count(prints[at] ^ self.prints[item]) <= RADIUS
        return at[close], item[close]

    def windows(self, features: dict[int, np.ndarray], ends: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(item length, window length, starts) of all windows that can be similar enough to an item.

        Such a window shares so many shingles with an item that this many of
        its pairs of neighbouring words occur in items; counting those leaves
        few windows to hash.  ``features`` has the words of all texts by 1 and their
        pairs by 2, ``ends`` the end of each text.  A text shorter than an item
        is one window.
        """
        counts = {width: np.concatenate([[0], np.cumsum(self.known[width][x >> np.uint64(64 - _SLOT_BITS)], dtype=np.int32)])
                  for width, x in features.items()}
        if not len(features[1]):
            return
        begins = np.concatenate([[0], ends[:-1]])
        sizes = ends - begins
        end_of = np.repeat(ends, sizes)
        shingles = lambda n: np.maximum(n - WIDTH + 1, 1)
        # the least overlap, and the pairs of words that so many shingles cover
        least = lambda a, b, width: -(-PERCENT * (shingles(a) + shingles(b)) // (100 + PERCENT)) + np.minimum(WIDTH, b) - width
        for length in self.of_length:
            width = min(2, length, len(end_of))
            known, span = counts[width], length - width + 1
            starts = np.flatnonzero(known[span:] - known[:-span] >= least(length, length, width))
            yield length, length, starts[end_of[starts] >= starts + length]
            short = np.flatnonzero((sizes < length) & (sizes >= width) & (100 * shingles(sizes) >= PERCENT * shingles(length)))
            short = short[known[ends[short] - width + 1] - known[begins[short]] >= least(length, sizes[short], width)]
            for size in np.unique(sizes[short]).tolist():
                yield length, size, begins[short[sizes[short] == size]]

    def matches(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity): for each text and item it contains, the most similar window."""
        words, ends = np.concatenate(texts), np.cumsum([len(x) for x in texts])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        features = {width: shingle_hashes(words, width) for width in (1, 2)}
        shingles = shingle_hashes(words, WIDTH) if len(words) >= WIDTH else words[:0]
        # a window shares no more shingles with an item than it has of any item
        known = np.concatenate([[0], np.cumsum(self.known[WIDTH][shingles >> np.uint64(64 - _SLOT_BITS)], dtype=np.int32)])
        for item_length, length, starts in self.windows(features, ends):
            if not len(starts):
                continue
            width = min(2, length)
            which, items = self.within_radius(fingerprints(features[width], starts, length - width + 1), item_length)
            starts = starts[which]
            if length >= WIDTH:
                size = length - WIDTH + 1
                both = known[starts + size] - known[starts]
                # the item has as many shingles as its length gives it
                enough = (100 + PERCENT) * both >= PERCENT * (size + max(1, item_length - WIDTH + 1))
                starts, items = starts[enough], items[enough]
            for start, item in zip(starts.tolist(), items.tolist()):
                window = shingles[start : start + size] if length >= WIDTH else shingle_hashes(words[start : start + length], WIDTH)
                found = similarity(self.shingles[item], Counter(window.tolist()))
                if 100 * found >= PERCENT:
                    key = int(np.searchsorted(ends, start, side="right")), item
                    best[key] = max(best.get(key, (0.0, 0, 0)), (found, -start, length))
        for (text, item), (found, start, length) in sorted(best.items()):
            yield text, item, -start - (int(ends[text - 1]) if text else 0), length, found


def find_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Which documents contain which items: (id_col, item_id_col, first_word, n_words, similarity).

    One row for each pair, with the most similar window (the first on a tie);
    no row for a clean document.  Whole texts are searched.  Null and empty
    documents and items match nothing, repeated rows match each for itself.
    Items go to the tasks in passes of ITEMS_PER_PASS, so a large set costs
    passes, not memory.
    """
    kinds = docs.schema[id_col].dataType, items.schema[item_id_col].dataType
    passes = -(-items.count() // ITEMS_PER_PASS)
    schema = T.StructType([
        T.StructField(id_col, kinds[0]), T.StructField("_item", T.IntegerType()), T.StructField("_first", T.IntegerType()),
        T.StructField("n_words", T.IntegerType()), T.StructField("similarity", T.DoubleType())])
    # twice the passes keeps each below the bound, however the hash deals the items out
    part = F.pmod(F.xxhash64(item_id_col, item_text_col), F.lit(max(1, 2 * passes if passes > 1 else 1)))
    results = []
    for k in range(2 * passes if passes > 1 else 1):
        rows = items.where(part == k).select(item_id_col, item_text_col).collect()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex([r[1] for r in rows]))
        numbers = docs.sparkSession.createDataFrame(
            [(i, r[0]) for i, r in enumerate(rows)], T.StructType([T.StructField("_item", T.IntegerType()), T.StructField(item_id_col, kinds[1])]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, low, size = [], 0, 0
                for at, text in enumerate(batch["text"]):
                    texts.append(word_hashes(text.as_py()))
                    size += len(texts[-1])
                    if size > WORDS_AT_ONCE or at == len(batch) - 1:
                        if found := list(index.value.matches(texts)):
                            text_at, item, first, length, close = zip(*found)
                            yield pa.record_batch([
                                batch["id"].take(pa.array([low + x for x in text_at])), pa.array(item, pa.int32()), pa.array(first, pa.int32()),
                                pa.array(length, pa.int32()), pa.array(close, pa.float64())], names=schema.names)
                        texts, low, size = [], at + 1, 0

        found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(releasing(search), schema)
        results.append(found.join(numbers, "_item").select(id_col, item_id_col, F.col("_first").alias("first_word"), "n_words", "similarity"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, the place and the similarity."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return find_items(read("documents"), read("benchmark"))


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that contain no item; columns stay as they are.  Rows with a null id stay."""
    found = find_items(docs, items, id_col, text_col).select(F.col(id_col).alias("_found")).distinct()
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
