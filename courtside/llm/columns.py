"""Columns that an operator adds on its way never touch those of its input."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator whose own columns begin with ``_``: input columns that do too get other names meanwhile.

    A column that an argument names is left as it is.
    """
    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        named = {x for x in (*args, *kwargs.values()) if isinstance(x, str)}
        aside = {c: f"aside {i}" for i, c in enumerate(docs.columns) if c.startswith("_") and c not in named}
        out = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
        return out.withColumnsRenamed({new: old for old, new in aside.items()})

    return run
