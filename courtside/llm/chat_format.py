"""Chat transcripts with their roles repaired at least cost, rendered for training.

Legal transcripts have at most one system turn, at the start, and then user and
assistant in turn, the user first.  Real ones break this.  Dynamic programming
over the automaton of legal turns chooses, for each row, to keep its role,
relabel it, merge it with the turn before or insert an empty turn in front, so
that the sum of costs is least.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import written

#: States of the automaton: the role of the turn before, START before the first.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
#: Which turns can follow which state.
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
#: Other names of roles.
NAMES = {"system": SYSTEM, "user": USER, "human": USER, "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT}
#: What a repair costs; UNNAMED is the cost of making a row whose role is null or unknown a user's or assistant's.
MERGE, INSERT, RELABEL, UNNAMED = 1.0, 2.0, 3.0, 0.5

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _moves() -> tuple[np.ndarray, dict[tuple[int, int], tuple[str, int]]]:
    """Least cost from a state to a row of a role, and how: (keep or merge or insert, role of the empty turn)."""
    cost, how = np.full((4, 4), np.inf), {}
    for state in range(4):
        for role in (SYSTEM, USER, ASSISTANT):
            options = [(0.0, "keep", 0)] * (role in LEGAL[state]) + [(MERGE, "merge", 0)] * (role == state)
            options += [(INSERT, "insert", empty) for empty in LEGAL[state] if role in LEGAL[empty]]
            if options:
                cost[state, role], *rest = min(options)
                how[state, role] = tuple(rest)
    return cost, how


MOVES, HOW = _moves()


def _step(role: str | None) -> np.ndarray:
    """Cost (state before, state after) of one row with this role."""
    given = NAMES.get((role or "").strip().lower())
    label = np.array([np.inf, *(0.0 if r == given else RELABEL if given or r == SYSTEM else UNNAMED for r in (SYSTEM, USER, ASSISTANT))])
    return MOVES + label


def costs(roles: Iterable[str | None]) -> np.ndarray:
    """Least cost (state before, state after) over all repairs of a run of rows."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + _step(role)[None]).min(axis=1)
    return total


def repair(roles: list[str | None], before: int = START, after: int | None = None) -> list[int]:
    """The repaired role of each row, at least cost, between two states; the smallest role on a tie."""
    best, back = np.full(4, np.inf), []
    best[before] = 0
    for role in roles:
        options = best[:, None] + _step(role)
        back.append(options.argmin(axis=0))
        best = options.min(axis=0)
    state = int(best.argmin()) if after is None else after
    found = []
    for came in reversed(back):
        found.append(state)
        state = int(came[state])
    return found[::-1]


def render(roles: list[int], texts: list[str | None], before: int, last: bool) -> list[tuple[str, str]]:
    """(repair, piece) of each row; the pieces of a transcript, joined in order, are the rendered transcript.

    A piece closes the turn before it, unless the row is merged with that turn;
    the last one closes its own.  Markers inside a text are broken by a space.
    """
    out = []
    for role, text in zip(roles, texts):
        how, empty = HOW[before, role]
        text = (text or "").replace("<|", "< |")
        end = f"{CLOSE}\n" if before else ""
        if how == "merge":
            piece = f"\n{text}"
        elif how == "insert":
            piece = f"{end}{OPEN}{ROLES[empty]}\n{CLOSE}\n{OPEN}{ROLES[role]}\n{text}"
        else:
            piece = f"{end}{OPEN}{ROLES[role]}\n{text}"
        out.append((how, piece))
        before = role
    if last and out:
        out[-1] = out[-1][0], f"{out[-1][1]}{CLOSE}\n"
    return out


def _borders(parts: pd.DataFrame) -> dict[tuple, tuple[int, int, bool]]:
    """(state before, state after, last) for each piece of a transcript that lies in several parts.

    ``parts`` has a row (conv, part, cost matrix) for each; at most two
    transcripts of a part reach into others, so there are few.
    """
    found, runs = {}, defaultdict(list)
    for conv, part, cost in sorted(zip(parts["conv"], parts["part"], parts["cost"]), key=lambda x: x[1]):
        runs[conv].append((part, np.array(cost).reshape(4, 4)))
    for conv, run in runs.items():
        best, back = np.array([0, np.inf, np.inf, np.inf]), []
        for _, cost in run:
            options = best[:, None] + cost
            back.append(options.argmin(axis=0))
            best = options.min(axis=0)
        state = int(best.argmin())
        for k in range(len(run) - 1, -1, -1):
            found[run[k][0], conv] = int(back[k][state]), state, k == len(run) - 1
            state = int(back[k][state])
    return found


def format_chats(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Repair and render every row: (conv_col, turn_col, position, role, repair, rendered).

    ``rendered`` of a transcript's rows, joined by ``position``, is the
    transcript.  Rows are ordered by turn, then role and text, nulls first.
    Null texts are empty turns, null or unknown roles get the cheapest one,
    rows with a null transcript id are one transcript, and repeated rows count
    each.  Other columns are ignored.

    Rows are sorted into parts of like size over the cluster.  A transcript of
    any length may lie in many: each part gives its least cost for every state
    it may begin and end in, which joins them exactly.
    """
    names = {"conv": conv_col, "turn": turn_col, "role": role_col, "text": text_col}
    rows = turns.select(*(F.col(c).alias(n) for n, c in names.items()))
    order = ["conv", "turn", "role", "text"]
    parts = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "chats")
    spread = parts.groupBy("conv").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    kind = turns.schema[conv_col].dataType.simpleString()

    def measure(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["turn", "role", "text"], na_position="first")
        return pd.DataFrame({"part": frame["part"].iloc[:1], "name": frame["name"].iloc[:1], "cost": [costs(frame["role"]).ravel().tolist()]})

    # ids are compared as text, so that null is one of them
    name = F.coalesce(F.concat(F.lit("="), F.col("conv").cast("string")), F.lit(""))
    across = (
        parts.join(spread.select(F.col("conv").alias("other")), F.col("conv").eqNullSafe(F.col("other")), "left_semi")
        .withColumn("name", name).groupBy("part", "name").applyInPandas(measure, "part int, name string, cost array<double>").toPandas()
    )
    borders = _borders(across.rename(columns={"name": "conv"}))

    def finish(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["name", "turn", "role", "text"], na_position="first").reset_index(drop=True)
        part, found = int(frame["part"].iloc[0]), []
        for one, run in frame.groupby("name", sort=False).indices.items():
            before, after, last = borders.get((part, one), (START, None, True))
            roles = repair([frame["role"].iat[i] for i in run], before, after)
            done = render(roles, [frame["text"].iat[i] for i in run], before, last)
            found += [(ROLES[r], *x) for r, x in zip(roles, done)]
        frame["position"] = (part << 33) + np.arange(len(frame))
        frame[["role", "repair", "rendered"]] = found
        return frame[["conv", "turn", "position", "role", "repair", "rendered"]]

    turn = turns.schema[turn_col].dataType.simpleString()
    done = parts.withColumn("name", name).groupBy("part").applyInPandas(
        finish, f"conv {kind}, turn {turn}, position long, role string, repair string, rendered string")
    return done.withColumnsRenamed({"conv": conv_col, "turn": turn_col})


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role, rendered."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
