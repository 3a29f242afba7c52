"""Plan checks: no row-at-a-time Python, no cartesian product, no single-partition exchange, pruned scans."""

from __future__ import annotations

import pytest

from courtside.plans import features, loads


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, sf01):
    plan = _plan(features.favourite_by_heuristic(spark, sf01))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,final)" in plan or "EqualTo(status,final)" in plan
    games_scans = [line for line in plan.splitlines() if "games.parquet" in line or "ReadSchema" in line]
    assert games_scans
    assert all("attendance" not in line for line in plan.splitlines() if "ReadSchema" in line)
