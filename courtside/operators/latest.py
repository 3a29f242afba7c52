"""Newest row per key, and rows at a group's maximum.

Both are written as aggregations rather than ``row_number`` windows: an
aggregate is combined map-side before the shuffle, so one key that holds a
large share of the rows (an hourly re-run entity, a re-delivered payload)
still leaves each reducer with one partial row per map task instead of all
of that key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    smallest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically, so put the tie-breakers last
    (for example ``["created_at", "prediction_id"]``).  ``smallest=True`` keeps
    the least tuple instead.  Column order of ``df`` is preserved.
    """
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    pick = F.min_by if smallest else F.max_by
    row = pick(F.struct(*payload), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(row.alias("_row")).select(*keys, "_row.*").select(*df.columns)


def newest_then_smallest(ts: str, tie: str) -> list[Column]:
    """Ordering for ``latest_per_key(..., smallest=True)``: newest ``ts``, ties to the smaller ``tie``."""
    return [-F.unix_micros(F.col(ts)), F.col(tie)]


def rows_at_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the greatest ``value`` of its ``keys`` group.

    Ties are all kept.  The join back is on the key *and* the value, so a hot
    group is spread by its values instead of landing in one task.
    """
    top = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(top, [*keys, value], "left_semi")
