"""Repair the roles of conversations at minimum cost, by dynamic programming over the automaton of legal turns.

A legal conversation may open with one system turn; then user and assistant alternate, the user first. A turn can
keep its role, take another, merge into the turn before it, or have empty turns put before it. The cheapest mix wins.

A long conversation is cut into segments of equally many turns, whatever their numbers. Each segment first yields its cost from any state to any other, a small
table. Those tables are combined per conversation, which fixes the state at every cut, and the segments are then
repaired one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.sizing import small
from flightlake.operators.ordering import sequence_rows
from flightlake.session import stage

#: In order of preference among equally cheap repairs.
ROLES = ("user", "assistant", "system")
#: The role before a turn ("" at the start) -> the role that may follow.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = ("", *ROLES)
RELABEL, MERGE, INSERT = 2.0, 1.0, 3.0
#: Turns in one segment.
SEGMENT = 256
FAR = 1e18


def _paths() -> dict[tuple[str, str], tuple[str, ...]]:
    """The shortest run of empty turns that makes one role legal after another."""
    out = {}
    for before in STATES:
        runs = [()]
        while runs:
            run = runs.pop(0)
            for role in NEXT[run[-1] if run else before]:
                if (before, role) not in out:
                    out[before, role] = run
                    runs.append((*run, role))
    return out


BETWEEN = _paths()


def _moves(before: str, said: str | None) -> Iterator[tuple[float, str, str, tuple[str, ...]]]:
    """(cost, role, action, inserted roles) for each way to place a turn that was labelled `said`."""
    for role in ROLES:
        named = 0.0 if said == role else RELABEL
        if before == role:
            yield named + MERGE, role, "merge", ()
        if (before, role) in BETWEEN:
            gap = BETWEEN[before, role]
            yield named + INSERT * len(gap), role, "keep" if said == role else "relabel", gap


MOVES = {(before, said): tuple(_moves(before, said)) for before in STATES for said in (*ROLES, None)}


def _known(role: object) -> str | None:
    role = role.strip().lower() if isinstance(role, str) else None
    return role if role in ROLES else None


def _forward(roles: list[str | None], start: str) -> tuple[list[dict], dict[str, float]]:
    """Per turn, the best way into each state, and the cost of ending in each."""
    cost, steps = {start: 0.0}, []
    for said in roles:
        best: dict[str, tuple] = {}
        for before in STATES:
            if before in cost:
                for price, role, action, gap in MOVES[before, said]:
                    if cost[before] + price < best.get(role, (FAR,))[0]:
                        best[role] = (cost[before] + price, before, action, gap)
        steps.append(best)
        cost = {role: way[0] for role, way in best.items()}
    return steps, cost


def repair(roles: list[str | None], start: str = "", end: str | None = None) -> list[tuple[str, str, tuple[str, ...]]]:
    """(role, action, empty turns before it) for each turn, at minimum cost from state `start` to `end` (any if None)."""
    steps, cost = _forward([_known(r) for r in roles], start)
    state = end if end is not None else min(cost, key=lambda s: (cost[s], STATES.index(s)))
    out = []
    for best in reversed(steps):
        _, before, action, gap = best[state]
        out.append((state, action, gap))
        state = before
    return out[::-1]


def _costs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    roles = [_known(r) for r in rows.sort_values("number")["role"]]
    made = [(key[0], key[1], a, b, c) for a in STATES for b, c in _forward(roles, a)[1].items()]
    return pd.DataFrame(made, columns=["conv_id", "segment", "before", "after", "cost"])


def _cuts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """The states at the cuts of one conversation, from its segments' cost tables."""
    ways, cost = [], {"": 0.0}
    for segment, own in rows.groupby("segment", sort=True):
        best: dict[str, tuple[float, str]] = {}
        for before, after, price in zip(own["before"], own["after"], own["cost"]):
            if before in cost and cost[before] + price < best.get(after, (FAR,))[0]:
                best[after] = (cost[before] + price, before)
        ways.append((segment, best))
        cost = {state: way[0] for state, way in best.items()}
    state, made = min(cost, key=lambda s: (cost[s], STATES.index(s))), []
    for segment, best in reversed(ways):
        made.append((key[0], segment, best[state][1], state))
        state = best[state][1]
    return pd.DataFrame(made, columns=["conv_id", "segment", "before", "after"])


def _header(role: str, first: bool) -> str:
    return ("" if first else "<|end|>\n") + f"<|{role}|>\n"


def _render(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("number")
    start = rows["before"].iloc[0]
    made, first = [], start == ""
    for (_, r), (role, action, gap) in zip(rows.iterrows(), repair(list(rows["role"]), start, rows["after"].iloc[0])):
        text, piece = r["text"] if isinstance(r["text"], str) else "", ""
        for empty in gap:
            piece, first = piece + _header(empty, first), False
        piece, first = piece + ("\n" if action == "merge" else _header(role, first)) + text, False
        made.append((r["conv_id"], r["turn"], r["role"], role, action, len(gap), piece))
    return pd.DataFrame(made, columns=["conv_id", "turn", "old_role", "role", "action", "n_inserted", "rendered"])


def format_chats(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, turn, old_role, role, action, n_inserted, rendered.

    action is keep, relabel or merge, and n_inserted the empty turns put before it. The `rendered` pieces of a
    conversation, joined in order of turn, old_role and text, are its training text; a closing mark ends each turn
    but the last. A null or unknown role costs one relabelling, a null text is empty, null turns come last, and turns
    with equal numbers go by role and text. Rows with a null conv_id form one conversation. Repeated rows are turns
    of their own. An empty table gives an empty result; other columns are ignored.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"),
    )
    # copies of a row are told apart, so that many of them do not fall into one range
    order = [F.col(c).asc_nulls_last() for c in ("conv_id", "turn", "role", "text")]
    numbered = sequence_rows(turns.withColumn("copy", F.monotonically_increasing_id()), [*order, "copy"], "number").drop("copy")
    firsts = stage(numbered.groupBy(F.col("conv_id").alias("c")).agg(F.min("number").alias("first")), "chat_starts")
    turns = numbered.join(small(firsts), F.col("conv_id").eqNullSafe(F.col("c"))).drop("c")
    turns = turns.withColumn("segment", F.floor((F.col("number") - F.col("first")) / SEGMENT)).drop("first")
    costs = turns.select("conv_id", "segment", "number", "role").groupBy("conv_id", "segment").applyInPandas(_costs, "conv_id long, segment long, before string, after string, cost double")
    cuts = stage(costs.groupBy("conv_id").applyInPandas(_cuts, "conv_id long, segment long, before string, after string"), "chat_cuts")
    cuts = cuts.select(F.col("conv_id").alias("c"), F.col("segment").alias("s"), "before", "after")
    placed = turns.join(cuts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("segment") == F.col("s"))).drop("c", "s")
    schema = "conv_id long, turn long, old_role string, role string, action string, n_inserted int, rendered string"
    return placed.groupBy("conv_id", "segment").applyInPandas(_render, schema)
