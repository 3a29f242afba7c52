"""Near-duplicate documents: Jaccard join on word shingles with adaptive multi-match prefixes.

Two documents link when their sets of distinct five-word shingles overlap by
75 percent or more; linked documents form groups.  The join runs in four steps.

1. ``shared_shingles`` finds the shingles that occur in more than one document.
   A document can only have a partner if that share of its own set is shared,
   which most documents fail, so later steps see a small part of the input.
2. Shingles are ordered from rare to common.  If x and y link, any prefixes of
   both that leave out fewer than the needed overlap have a shingle in common,
   and prefixes longer by k - 1 have k in common.  Each document picks the k
   that costs least by the frequencies of its own shingles (``prefixes``).
3. Pairs that share enough prefix shingles are verified on their whole sets.
   Documents below a very common prefix shingle are not paired row by row:
   they are dealt into blocks, and a task compares two blocks by matrix
   products and returns only enough links to connect what belongs together.
4. Connected components of the links are the groups.

Nothing is sampled or capped, and copies of one set count as one vertex.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.llm.components import connected_components
from courtside.llm.memory import releasing
from courtside.llm.storage import written
from courtside.llm.words import distinct, shingle_hashes, word_hashes

#: Characters of text whose shingles are compared in one task of the first step (about 2 million shingles).
CHARS_PER_SLOT = 12_000_000
#: Shingles gathered in a task before they are dealt out.
SHINGLES_PER_FLUSH = 1_000_000
#: A prefix shingle of more documents than this is compared in blocks.
BLOCK_ABOVE = 100
#: Documents, and shingles of their sets, that one block holds at most on average.
BLOCK_DOCS, BLOCK_SHINGLES = 1_500, 1_000_000
#: How many shared prefix shingles a document can ask for.
MATCHES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32)

#: Shingles are kept as 48-bit numbers: six bytes in the first shuffle.
_BITS = 48


def _six_bytes(values: np.ndarray) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six_bytes(parts: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, 6)
    out = np.zeros((len(raw), 8), np.uint8)
    out[:, :6] = raw
    return out.view("<u8").ravel()


def _repeated(ordered: np.ndarray) -> np.ndarray:
    """Which values of a sorted array occur more than once."""
    same = ordered[1:] == ordered[:-1]
    return np.append(same, False) | np.append(False, same)


def _deal(keys: list[int], ids: list, sets: list[np.ndarray], sizes: list[int], slots: int, turn: int) -> Iterator[tuple]:
    """Rows (slot, keys, ids, sizes, counts, shingles) for a number of documents.

    A shingle that only one of these documents has goes to the slot of its
    value, where it meets the same shingle of other tasks.  One that several
    have is known to be shared: it stays with its documents, in a slot beyond
    the others, and only one copy without an owner goes to the slot of its
    value.  So a shingle of very many documents never piles up in one task.
    ``turn`` is the task's number times 2**32 plus its count of flushes; their
    sum spreads the slots beyond the others over tasks and flushes alike.
    """
    sizes_here = np.array([len(x) for x in sets])
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes_here)
    order = np.argsort(values, kind="stable")
    shared = np.zeros(len(values), bool)
    shared[order] = _repeated(values[order])
    own = np.bincount(owner[shared], minlength=len(sets))
    yield slots + sum(divmod(turn, 2**32)) % slots, keys, ids, sizes, own.tolist(), _six_bytes(values[shared])
    loose = distinct(values[shared])
    values = np.concatenate([values[~shared], loose])
    owner = np.concatenate([owner[~shared], np.full(len(loose), len(sets))])
    slot = (values * np.uint64(slots) >> np.uint64(_BITS)).astype(np.int64)
    order = np.argsort(slot * (len(sets) + 1) + owner, kind="stable")
    values, owner, slot = values[order], owner[order], slot[order]
    bounds = np.searchsorted(slot, np.arange(slots + 1))
    numbers = np.array([*keys, 0], dtype=np.int64)
    for k in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[k], bounds[k + 1])
        who, counts = np.unique(owner[part], return_counts=True)
        ownerless = int(counts[-1]) if who[-1] == len(sets) else 0
        who, counts = (who[:-1], counts[:-1]) if ownerless else (who, counts)
        yield int(k), numbers[who].tolist(), None, None, [*counts.tolist(), ownerless], _six_bytes(values[part])


def _meet(table: pa.Table, slots: int) -> pa.Table:
    """The rows of one slot without the shingles that no other document has."""
    if table["slot"][0].as_py() >= slots:
        return table.drop_columns(["slot"])
    values = _from_six_bytes(table["shingles"].to_pylist())
    keys, counts = table["keys"].to_pylist(), table["counts"].to_pylist()
    owner = np.repeat(np.arange(sum(map(len, counts))), np.concatenate(counts))
    order = np.argsort(values, kind="stable")
    keep = np.zeros(len(values), bool)
    keep[order] = _repeated(values[order])
    left = np.bincount(owner[keep], minlength=sum(map(len, counts)))
    rows, low, at = [], 0, 0
    for some, n in zip(keys, counts):
        high, end = low + sum(n), at + len(n) - 1
        # the last count is of shingles without an owner: they have told the others, and go
        owned = slice(low, high - n[-1])
        rows.append((left[at:end].tolist(), _six_bytes(values[owned][keep[owned]])))
        low, at = high, end + 1
    table = table.drop_columns(["slot"])
    for name, column in zip(("counts", "shingles"), zip(*rows)):
        at = table.schema.get_field_index(name)
        table = table.set_column(at, table.schema.field(at), pa.chunked_array([pa.array(column, table.schema.field(at).type)]))
    return table


def _gather(table: pa.Table, schema: pa.Schema) -> pa.Table:
    """One row for each document of a flush, with all shingles that others have too."""
    own = next(i for i, x in enumerate(table["sizes"]) if x.is_valid)
    keys = table["keys"][own].as_py()
    place = {key: i for i, key in enumerate(keys)}
    owner = np.repeat([place[k] for some in table["keys"].to_pylist() for k in some], np.concatenate(table["counts"].to_pylist()).astype(np.int64))
    values = _from_six_bytes(table["shingles"].to_pylist()).astype(np.int64)[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner.astype(np.int64), minlength=len(keys)))
    return pa.table([pa.array(keys, pa.int64()), table["ids"][own].values, table["sizes"][own].values,
                     pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values))], schema=schema)


def shared_shingles(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(key, id, n_shingles, shingles): the size of every document's set and those of its shingles that others have too.

    ``key`` numbers a distinct pair of id and text; rows repeated far apart can
    come back more than once.  Shingles are 48-bit hashes.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chars = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = int(min(2**15, max(4, int(spark.conf.get("spark.sql.shuffle.partitions")) // 2, chars // CHARS_PER_SLOT)))
    dealt = T.StructType([
        T.StructField("slot", T.IntegerType()), T.StructField("flush", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(kind)), T.StructField("sizes", T.ArrayType(T.IntegerType())),
        T.StructField("counts", T.ArrayType(T.IntegerType())), T.StructField("shingles", T.BinaryType()),
    ])
    out = T.StructType([
        T.StructField("key", T.LongType()), T.StructField("id", kind), T.StructField("n_shingles", T.IntegerType()),
        T.StructField("shingles", T.ArrayType(T.LongType()))])
    id_type = rows.select("id").limit(0).toArrow().schema.field("id").type
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(id_type), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
    dealt_schema = pa.schema(list(zip(dealt.names, types)))
    out_schema = pa.schema(list(zip(out.names, (pa.int64(), id_type, pa.int32(), pa.list_(pa.int64())))))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flush, waiting, size = TaskContext.get().partitionId() << 32, {}, 0

        def send() -> Iterator[pa.RecordBatch]:
            ids, sizes, sets = zip(*waiting.values())
            for slot, *row in _deal(list(waiting), list(ids), list(sets), list(sizes), slots, flush):
                yield pa.record_batch([pa.array([x], t) for x, t in zip((slot, flush, *row), types)], schema=dealt_schema)

        for batch in batches:
            for key, one, text in zip(batch["key"].to_pylist(), batch["id"].to_pylist(), batch["text"]):
                shingles = distinct(shingle_hashes(word_hashes(text.as_py()), width))
                waiting[key] = one, len(shingles), distinct(shingles >> np.uint64(64 - _BITS))
                size += len(shingles)
                if size >= SHINGLES_PER_FLUSH:
                    yield from send()
                    flush, waiting, size = flush + 1, {}, 0
        if waiting:
            yield from send()

    return (
        rows.mapInArrow(releasing(deal), dealt)
        .groupBy("slot").applyInArrow(releasing(lambda table: _meet(table, slots)), T.StructType(dealt.fields[1:]))
        .groupBy("flush").applyInArrow(releasing(lambda table: _gather(table, out_schema)), out)
    )


def _needed(size: int, percent: int) -> int:
    """The least overlap that a set of this size has with any set it links to."""
    return -(-percent * size // 100)


def prefix(frequencies: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """(length, matches): how many of a set's shared shingles, rarest first, to look up, and how many must match.

    Shingles of no other set come before these and are looked up for free.
    Looking up costs the frequencies of the prefix; at most that sum over
    ``matches`` documents can share so many of its shingles, and verifying one
    costs the set's size.  The cheapest length wins.
    """
    needed = _needed(size, percent)
    first = size - needed + 1 - (size - len(frequencies))
    if first <= 0:
        return 0, 1
    cost = np.cumsum(frequencies - 1)
    options = [(float(cost[first + k - 2]) * (1 + size / 16 / k), first + k - 1, k)
               for k in MATCHES if k <= needed and first + k - 1 <= len(frequencies)]
    return min(options)[1:] if options else (0, 1)


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(vertex, size, matches, shingle, frequency) for each prefix shingle of each set (vertex, size, shingles)."""
    rows = sets.select("vertex", "size", F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    ranked = rows.join(common, "shingle").groupBy("vertex", "size").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias("ranked"))

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for vertex, size, freq, shingles in zip(frame["vertex"], frame["size"], frame["freq"], frame["shingles"]):
                length, matches = prefix(np.asarray(freq), size, percent)
                if length:
                    out.append(pd.DataFrame({"vertex": vertex, "size": size, "matches": matches,
                                             "shingle": shingles[:length], "frequency": freq[:length]}))
            if out:
                yield pd.concat(out)

    return ranked.select("vertex", "size", F.col("ranked.frequency").alias("freq"), F.col("ranked.shingle").alias("shingles")).mapInPandas(
        choose, "vertex long, size int, matches int, shingle long, frequency long")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as a matrix.

    Values of many sets are counted by products of 0/1 matrices, the others by
    going through the pairs of sets that have them.
    """
    count = len(sets)
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(count), [len(x) for x in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    starts = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    sizes = np.diff(np.append(starts, len(flat)))
    column = np.repeat(np.arange(len(starts)), sizes)
    common = sizes > max(8, count // 16)
    out = np.zeros((count, count), np.float32)
    numbers = np.cumsum(common) - 1
    here = common[column]
    columns, rows = numbers[column[here]], owner[here]
    for low in range(0, int(common.sum()), 1024):
        part = (columns >= low) & (columns < low + 1024)
        dense = np.zeros((count, 1024), np.float32)
        dense[rows[part], columns[part] - low] = 1
        out += dense @ dense.T
    column, rows = column[~here], owner[~here]
    at, step = np.arange(len(rows)), 1
    flat_out = out.reshape(-1)
    while len(at := at[at + step < len(rows)]) and len(at := at[column[at + step] == column[at]]):
        a, b = rows[at], rows[at + step]
        np.add.at(flat_out, np.concatenate([a * count + b, b * count + a]), 1)
        step += 1
    return out


def _connect(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links (a, b) that connect all linked sets of one pair of blocks: a is each set's first linked one."""
    frame = frame.drop_duplicates("vertex")
    sizes, vertex = frame["size"].to_numpy(np.int64), frame["vertex"].to_numpy()
    both = overlaps(list(frame["shingles"])).astype(np.int64)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(len(vertex))
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        if (new == label).all():
            break
        label = new
    keep = label != np.arange(len(label))
    return pd.DataFrame({"a": vertex[keep], "b": vertex[label[keep]]})


def links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets (vertex, size, shingles), enough of them to connect every linked pair."""
    posts = written(prefixes(sets, percent), "prefixes")
    rare = posts.where(F.col("frequency") <= BLOCK_ABOVE)
    side = lambda n: rare.select("shingle", *(F.col(c).alias(c + n) for c in ("vertex", "size", "matches")))
    near = (
        side("1").join(side("2"), "shingle")
        .where("vertex1 < vertex2")
        .where(100 * F.least("size1", "size2") >= percent * F.greatest("size1", "size2"))
        .groupBy("vertex1", "vertex2").agg(F.count("*").alias("found"), F.min(F.least("matches1", "matches2")).alias("matches"))
        .where("found >= matches")
    )
    whole = lambda n: sets.select(*(F.col(c).alias(c + n) for c in ("vertex", "size", "shingles")))
    both = F.size(F.array_intersect("shingles1", "shingles2"))
    checked = (
        near.join(whole("1"), "vertex1").join(whole("2"), "vertex2")
        .select("vertex1", "vertex2", "size1", "size2", both.alias("both"))
        .where(100 * F.col("both") >= percent * (F.col("size1") + F.col("size2") - F.col("both")))
        .select(F.col("vertex1").alias("a"), F.col("vertex2").alias("b"))
    )
    common = posts.where(F.col("frequency") > BLOCK_ABOVE)
    blocks = common.groupBy("shingle").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vertex", "shingle"), F.col("blocks")).cast("int")
    met = (
        common.select("shingle", "vertex").join(blocks, "shingle")
        .select("shingle", "vertex", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("shingle", "vertex", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .join(sets, "vertex")
        .groupBy("shingle", "low", "high")
        .applyInPandas(releasing(lambda frame: _connect(frame, percent)), "a long, b long")
    )
    return checked.unionByName(met)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75,
) -> DataFrame:
    """Group documents whose sets of distinct ``width``-word shingles link at ``percent`` or more.

    Returns (id_col, n_shingles, component_id), one row for each distinct pair
    of id and text; component_id is the smallest id of the group, its own for
    a document without links.  Null and empty texts have no shingles and link
    with nothing; a text of fewer words is one shingle.  Repeated rows count
    once.  A null id is never a component_id unless the whole group has none.
    Other columns are ignored; an empty table gives an empty result.
    """
    found = written(
        shared_shingles(docs, id_col, text_col, width)
        .withColumn("open", (F.col("n_shingles") > 0) & (100 * F.size("shingles") >= percent * F.col("n_shingles")))
        .select(
            "key", "id", "n_shingles", F.when(F.col("open"), F.col("shingles")).alias("shingles"),
            # equal sets share all of their shingles, so they get one vertex
            F.when(F.col("open"), F.when(F.size("shingles") == F.col("n_shingles"), F.xxhash64(F.sort_array("shingles")))
                   .otherwise(F.xxhash64("key"))).alias("vertex")),
        "shared")
    sets = written(
        found.where("vertex is not null").groupBy("vertex")
        .agg(F.first("n_shingles").alias("size"), F.first("shingles").alias("shingles")), "sets")
    groups = connected_components(links(sets, percent))
    labelled = written(
        found.select("id", "n_shingles", "vertex").join(groups, "vertex", "left")
        .select("id", "n_shingles", F.coalesce("component", "vertex").alias("label")), "labels")
    lowest = labelled.where("label is not null").groupBy("label").agg(F.min("id").alias("lowest"))
    return labelled.join(lowest, "label", "left").select(
        F.col("id").alias(id_col), F.col("n_shingles").cast("long").alias("n_shingles"),
        F.coalesce("lowest", "id").alias("component_id")).distinct()


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the near copies of an earlier one: of each group, the row with the smallest id stays.

    Columns stay as they are.  Rows with a null id stay, since no group can name them.
    """
    groups = near_duplicates(docs, id_col, text_col)
    copies = groups.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_copy")).distinct()
    return docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")
