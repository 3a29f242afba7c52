"""Scalar column expressions shared by the jobs.

Everything here is a built-in Spark expression (JVM side, inside whole-stage
codegen) except ``json_number_text``, an Arrow-batched helper that needs the
shortest round-trip text of a double.
"""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Heuristic matchup model: the home side gets a fixed edge in points and the
# spread maps to a probability through a logistic curve.
HOME_EDGE_POINTS = 3.5
LOGISTIC_SCALE = 0.2
HOME_ADVANTAGE = 0.6

# Confidence tiers by home win probability, lowest first.
DEFAULT_TIERS: dict[str, float] = {"Low": 0.0, "Medium": 0.6, "High": 0.75}


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def heuristic_spread(home_ppg: str | Column, away_ppg: str | Column, edge: float = HOME_EDGE_POINTS) -> Column:
    """Predicted home-minus-away points: ppg difference plus the home edge."""
    return _c(home_ppg) - _c(away_ppg) + F.lit(edge)


def logistic_probability(spread: str | Column, scale: float = LOGISTIC_SCALE) -> Column:
    """Home win probability 1 / (1 + exp(-scale * spread))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.lit(scale) * _c(spread)))


def home_pick(p: str | Column, inclusive: bool) -> Column:
    """True when the home side is picked at probability p (p = 0.5 is home only when inclusive)."""
    return (_c(p) >= 0.5) if inclusive else (_c(p) > 0.5)


def pick_winner(
    spread: str | Column, p: str | Column, home: str | Column, away: str | Column, inclusive: bool = False
) -> Column:
    """Winner from the spread when present (spread > 0 is home), else from the probability."""
    s, prob = _c(spread), _c(p)
    return (
        F.when(s.isNotNull(), F.when(s > 0, _c(home)).otherwise(_c(away)))
        .when(prob.isNotNull(), F.when(home_pick(prob, inclusive), _c(home)).otherwise(_c(away)))
    )


def confidence_tier(
    p: str | Column, tiers: Mapping[str, float] = DEFAULT_TIERS, symmetric: bool = False
) -> Column:
    """Highest tier whose threshold is <= p; below every threshold gives the first tier.

    The home probability is used as is, so a confident away pick is the lowest
    tier, unless ``symmetric`` uses max(p, 1 - p).
    """
    prob = _c(p)
    if symmetric:
        prob = F.greatest(prob, F.lit(1.0) - prob)
    ordered = sorted(tiers.items(), key=lambda kv: kv[1], reverse=True)
    expr = None
    for name, threshold in ordered:
        expr = (F.when(prob >= threshold, name) if expr is None else expr.when(prob >= threshold, name))
    first = next(iter(tiers))
    return F.when(prob.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(first))


def probability_percentage(p: str | Column) -> Column:
    """p x 100 truncated toward zero, then '%' (0.29 gives '28%')."""
    return F.concat((_c(p) * 100).cast("long").cast("string"), F.lit("%"))


def probability_decimal(p: str | Column) -> Column:
    """p rounded to 2 places (half-even on the binary value), trailing zeros and point removed."""
    text = F.regexp_replace(F.format_number(_c(p), 2), ",", "")
    return F.regexp_replace(text, r"\.?0+$", "")


def probability_fraction(p: str | Column, max_denominator: int = 10) -> Column:
    """'n/d' nearest to p with 1 <= d <= max_denominator, the smaller d winning ties."""
    prob = _c(p)
    candidates = []
    for d in range(1, max_denominator + 1):
        n = F.floor(prob * d + 0.5)
        candidates.append(
            F.struct(F.abs(prob - n / F.lit(float(d))).alias("err"), F.lit(d).alias("d"), n.alias("n"))
        )
    best = F.array_min(F.array(*candidates))
    return F.concat(best["n"].cast("string"), F.lit("/"), best["d"].cast("string"))


def version_key(version: str | Column) -> Column:
    """Dot-separated version as an array of ints for ordering: 1.10.0 > 1.2.0, 1.0 = 1; parts that are no number are 0."""
    pieces = F.split(F.regexp_replace(_c(version), r"(\.0+)+\z", ""), r"\.")
    return F.transform(pieces, lambda x: F.coalesce(x.try_cast("bigint"), F.lit(0)))


_INTEGER_TEXT = r"^-?[0-9]+\z"
_FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def decode_value_kind(value: str | Column) -> Column:
    """Kind of a stored text value: json, integer, float, text (null for a null value)."""
    v = _c(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v.startswith("[") | v.startswith("{"), "json")
        .when(v.rlike(_INTEGER_TEXT) & v.try_cast("bigint").isNotNull(), "integer")
        .when(v.contains(".") & v.rlike(_FLOAT_TEXT), "float")
        .otherwise("text")
    )


def decoded_columns(value: str | Column, kind: str = "value_kind") -> list[Column]:
    """Typed columns for a decoded value; use after ``decode_value_kind`` is in ``kind``."""
    v, k = _c(value), F.col(kind)
    return [
        F.when(k == "integer", v.try_cast("bigint")).alias("long_value"),
        F.when(k == "float", v.try_cast("double")).alias("double_value"),
        F.when(k == "json", v).alias("json_value"),
        F.when(k == "text", v).alias("text_value"),
    ]


def numeric_value(value: str | Column) -> Column:
    """A stored text value as a double when it decodes as integer or float, else null."""
    v = _c(value)
    kind = decode_value_kind(v)
    return F.when(kind.isin("integer", "float"), v.try_cast("double"))


@F.pandas_udf(T.StringType())
def json_number_text(x: pd.Series) -> pd.Series:
    """Shortest text that reads back to the same double, '.0' added to whole numbers."""
    return x.map(lambda v: None if pd.isna(v) else repr(float(v)))
