"""Exact global ranks, exact-size splits and cross-validation folds.

A global rank needs a total order over all rows.  An unpartitioned window
would pull every row into one task, so the rank is built from Spark's
distributed sort instead:

1. ``orderBy`` range-partitions and sorts the rows (hot sort values are split
   across partitions by the later sort columns);
2. ``monotonically_increasing_id`` records each row's partition (upper 31
   bits) and position in it (lower 33 bits), which follow the sort order;
3. the result is checkpointed to the shared folder, so the counts and the
   positions come from the same materialisation and survive executor loss;
4. per-partition counts (one row per partition) give cumulative offsets, which
   are broadcast back: rank = offset + position.

Fractions such as 0.7 are applied with exact rational arithmetic, so
``floor(0.7 * 70)`` is 49 and not 48.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.session import scratch_root

_POS_BITS = 33
#: Rows of one group that a trailing window handles in one task.
BLOCK_ROWS = 100_000


def group_rank(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], rank_col: str = "rank",
    running: Sequence[str] = (),
) -> DataFrame:
    """Add ``rank_col`` = 0-based position of each row within its ``groups`` in ``order``, and ``_n``.

    ``order`` should end with a key so ranks are reproducible.  A hot group
    is split over several sort partitions, so no group lands in one task; the
    per-(group, partition) count table is about as large as the number of
    groups plus partitions.  With no groups this is an exact global rank and
    the count table (one row per partition) is broadcast.

    For each column ``c`` in ``running``, ``running_c`` is the sum of ``c``
    over the group's rows up to and including this one, built the same way:
    per-partition totals give offsets, and a window inside one sort
    partition adds the rest.
    """
    if rank_col in ("_mid", "_part", "_pos", "_first", "_offset", "_n"):
        raise ValueError(f"rank column name {rank_col!r} is used internally")
    spark = SparkSession.getActiveSession() or df.sparkSession
    scratch_root(spark)
    g = list(groups)
    cols = [F.col(c) for c in g] + [F.col(c) if isinstance(c, str) else c for c in order]
    sorted_df = (
        df.orderBy(*cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _POS_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    stats = sorted_df.groupBy(*g, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"),
        *[F.sum(c).alias(f"_tot_{c}") for c in running],
    )
    within = Window.partitionBy(*g).orderBy("_part")
    earlier = within.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(
        *[F.col(c).alias(f"_g_{c}") for c in g], F.col("_part").alias("_g_part"), "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(*g)).alias("_n"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_off_{c}") for c in running],
    )
    if not g:
        stats = F.broadcast(stats)
    cond = F.col("_part") == F.col("_g_part")
    for c in g:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    out = sorted_df.join(stats, cond)
    in_part = Window.partitionBy(*g, "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    for c in running:
        out = out.withColumn(f"running_{c}", F.col(f"_off_{c}") + F.sum(c).over(in_part))
    return out.withColumn(rank_col, F.col("_offset") + F.col("_pos") - F.col("_first")).drop(
        "_part", "_pos", "_first", "_offset", "_g_part", *[f"_g_{c}" for c in g],
        *[f"_off_{c}" for c in running],
    )


def sliced_rank(
    df: DataFrame, groups: Sequence[str], slice_by: str, order: Sequence[str | Column], rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col`` = 0-based position of each row within its ``groups``, by ``slice_by`` and then ``order``.

    For groups that a column such as the day cuts into slices that fit in a
    task.  Rows are counted per slice and numbered within it, so nothing is
    sorted globally and a hot group is spread over its slices.
    """
    keys = [*groups, slice_by]
    earlier = Window.partitionBy(*groups).orderBy(slice_by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt")).select(
        *[F.col(c).alias(f"_g_{c}") for c in keys], F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_offset"))
    same = F.lit(True)
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return df.withColumn("_place", place).join(offsets, same).withColumn(
        rank_col, F.col("_offset") + F.col("_place")).select(*df.columns, rank_col)


def with_trailing(
    df: DataFrame, groups: Sequence[str], slice_by: str, order: Sequence[str | Column], first: int, last: int,
    values: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the rows from ``first`` to ``last`` (relative, at most 0) of each row's group.

    Groups are cut into blocks of consecutive rows, and the rows that the next
    block looks back on are handed to it too, so a group of any length is
    spread over tasks.
    """
    own = F.floor(F.col("_seq") / BLOCK_ROWS)
    blocks = F.sequence(own, F.floor((F.col("_seq") - first) / BLOCK_ROWS))
    spread = sliced_rank(df, groups, slice_by, order, "_seq").withColumn("_own", own).withColumn(
        "_block", F.explode(blocks))
    window = Window.partitionBy(*groups, "_block").orderBy("_seq").rowsBetween(first, last)
    return spread.withColumns({name: value.over(window) for name, value in values.items()}).filter(
        F.col("_own") == F.col("_block")).select(*df.columns, *values)


def global_rank(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 0-based position of each row in ``order`` over all rows, plus ``_n``."""
    return group_rank(df, [], order, rank_col)


def md5_order(seed: int | str, *keys: str) -> Column:
    """Lower-case hex md5 of ``'<seed>:' + key1 [+ ':' + key2 ...]``: a reproducible shuffle order."""
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(F.col(k))
    return F.md5(F.concat(*parts))


def _floor_share(n: Column, ratio: float) -> Column:
    frac = Fraction(str(ratio))
    return F.floor(n * F.lit(frac.numerator) / F.lit(frac.denominator)).cast("long")


def check_ratios(ratios: Sequence[float], tolerance: float) -> None:
    if any(r < 0 for r in ratios) or abs(sum(ratios) - 1.0) > tolerance:
        raise ValueError(f"split ratios {list(ratios)} must be non-negative and sum to 1")


def assign_split(
    ranked: DataFrame,
    ratios: tuple[float, float, float] = (0.7, 0.15, 0.15),
    names: tuple[str, str, str] = ("train", "val", "test"),
    rank_col: str = "rank",
    tolerance: float = 1e-6,
) -> DataFrame:
    """Exact-size split of ranked rows: first floor(r0 n) rows, next floor(r1 n), then the rest."""
    check_ratios(ratios, tolerance)
    n = F.col("_n")
    first = _floor_share(n, ratios[0])
    second = first + _floor_share(n, ratios[1])
    r = F.col(rank_col)
    return ranked.withColumn(
        "split", F.when(r < first, names[0]).when(r < second, names[1]).otherwise(names[2])
    )


def kfold_of_rank(rank: Column, n: Column, k: int) -> Column:
    """Fold of a 0-based rank when n rows form k folds, the first n mod k one row larger."""
    q = F.floor(n / F.lit(k)).cast("long")
    rem = n - q * F.lit(k)
    big = rem * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(
        rem + F.floor((rank - big) / F.greatest(q, F.lit(1)))
    ).cast("int")


def expanding_window_role(rank: Column, n: Column, fold: Column, k: int) -> Column:
    """Role of a rank in expanding-window fold ``fold``: test block t = n div (k+1)."""
    t = F.floor(n / F.lit(k + 1)).cast("long")
    start = n - (F.lit(k) - fold) * t
    return F.when((rank >= start) & (rank < start + t), "test").when(rank < start, "train")


def blocked_role(rank: Column, n: Column, fold: Column, k: int) -> Column:
    """Role of a rank in blocked fold ``fold``: blocks of t = n div k, the last to the end.

    Fold 0 trains on the first t div 2 rows and tests the rest of its block.
    """
    t = F.floor(n / F.lit(k)).cast("long")
    lo = fold * t
    hi = F.when(fold == k - 1, n).otherwise((fold + 1) * t)
    half = F.floor(t / 2)
    return (
        F.when(fold == 0, F.when(rank < half, "train").when(rank < t, "test"))
        .otherwise(F.when((rank >= lo) & (rank < hi), "test").when(rank < lo, "train"))
    )
