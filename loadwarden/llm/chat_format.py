"""Repair the turns of conversations at least cost and render them as training text.

A legal conversation is an optional system turn, then user and assistant by turns, ending with
the assistant. Each given turn keeps its role or gets another, joins the turn before it or
follows it, and empty turns fill gaps; a shortest path through the states decides which.

Very long conversations are cut into blocks of turns. A block first reports the least cost from
each state to each other; those small tables are chained per conversation, and each block is
then rendered between its two states. Blocks of one conversation, in order, make up its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.corpus import column, read_corpus

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = "start", *ROLES
STATES = (START, *ROLES)
MERGE, FILL, RELABEL, GUESS = 1, 2, 3, 1
NEVER = 1 << 40

# Empty turns to add when a turn of the second role comes after a state of the first.
FILLS = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,),
    (USER, ASSISTANT): (), (USER, USER): (ASSISTANT,),
    (ASSISTANT, USER): (), (ASSISTANT, ASSISTANT): (USER,),
}
ENDINGS = {SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}


class Step(NamedTuple):
    """How one given turn is taken: its role, the empty turns before it, and whether it joins the last."""

    role: str
    fills: tuple[str, ...]
    joins: bool


def _steps(state: str, given: str | None) -> Iterator[tuple[int, Step]]:
    for role in ROLES:
        price = 0 if role == given else RELABEL if given in ROLES else GUESS
        if role == state:
            yield price + MERGE, Step(role, (), True)
        if (state, role) in FILLS:
            fills = FILLS[state, role]
            yield price + FILL * len(fills), Step(role, fills, False)


def cheapest(roles: list[str | None], entry: str) -> dict[str, tuple[int, list[Step]]]:
    """For each state that the turns can end in: the least cost from ``entry``, and its steps."""
    best: dict[str, int] = {entry: 0}
    back: list[dict[str, tuple[str, Step]]] = []
    for given in roles:
        new: dict[str, tuple[int, str, Step]] = {}
        for state, so_far in best.items():
            for price, step in _steps(state, given):
                if step.role not in new or so_far + price < new[step.role][0]:
                    new[step.role] = (so_far + price, state, step)
        best = {role: cost for role, (cost, _, _) in new.items()}
        back.append({role: (state, step) for role, (_, state, step) in new.items()})
    found = {}
    for end, cost in best.items():
        state, steps = end, []
        for choices in reversed(back):
            state, step = choices[state]
            steps.append(step)
        found[end] = (cost, steps[::-1])
    return found


def _open(role: str, first: bool) -> str:
    return ("" if first else "<|end|>\n") + f"<|{role}|>\n"


def render(steps: list[Step], texts: list[str], entry: str, last: bool) -> str:
    out, first = [], entry == START
    for step, text in zip(steps, texts):
        for role in (*step.fills, *([] if step.joins else [step.role])):
            out.append(_open(role, first))
            first = False
        out.append(("\n" if step.joins else "") + text)
    if last:
        out += [_open(role, False) for role in ENDINGS[steps[-1].role]] + ["<|end|>\n"]
    return "".join(out)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", block: int = 512) -> DataFrame:
    """Rendered conversations: ``id_col``, ``part``, ``text``, ``turns``, ``relabelled``, ``merged``, ``filled``.

    A conversation of turns numbered under ``block`` is one row, part 0. Turns come in the order of
    number, role and text; equal rows count once. Roles ignore case and outer spaces, and unknown or
    missing ones are cheap to settle. Null texts are empty turns. Turns with no number come last,
    and a turn with no conversation id is a conversation of its own.
    """
    number = F.coalesce(column(turn_col).cast("long"), F.lit((1 << 62) - 1))
    turn = F.struct(number.alias("turn"), F.lower(F.trim(column(role_col))).alias("role"), F.coalesce(column(text_col), F.lit("")).alias("text"))
    alone = F.when(column(id_col).isNull(), F.xxhash64(turn))
    rows = turns.select(column(id_col).alias("conv"), alone.alias("alone"), F.floor(number / block).alias("part"), turn.alias("turn"))
    blocks = rows.groupBy("conv", "alone", "part").agg(F.sort_array(F.collect_set("turn")).alias("turns"))

    @F.pandas_udf("array<long>")
    def prices(roles: pd.Series) -> pd.Series:
        def table(own: list) -> list[int]:
            ends = [cheapest(list(own), entry) for entry in STATES]
            return [found[end][0] if end in found else NEVER for found in ends for end in STATES]

        return roles.map(table)

    @F.pandas_udf("array<struct<part:long,entry:string,exit:string,last:boolean>>")
    def chain(parts: pd.Series) -> pd.Series:
        def route(own: list) -> list[dict]:
            best, back = {START: 0}, []
            for item in own:
                new: dict[str, tuple[int, str]] = {}
                for state, so_far in best.items():
                    for end, price in zip(STATES, item["prices"][4 * STATES.index(state) :][:4]):
                        if price < NEVER and (end not in new or so_far + price < new[end][0]):
                            new[end] = (so_far + price, state)
                best = {end: cost for end, (cost, _) in new.items()}
                back.append(new)
            state = min(best, key=lambda s: best[s] + FILL * len(ENDINGS[s]))
            path = []
            for item, choices in zip(reversed(own), reversed(back)):
                path.append({"part": item["part"], "entry": choices[state][1], "exit": state, "last": not path})
                state = choices[state][1]
            return path

        return parts.map(lambda own: route(list(own)))

    @F.pandas_udf("text string, relabelled long, merged long, filled long")
    def write(turns: pd.Series, entry: pd.Series, exit_: pd.Series, last: pd.Series) -> pd.DataFrame:
        out = []
        for own, start, end, final in zip(turns, entry, exit_, last):
            roles = [t["role"] for t in own]
            steps = cheapest(roles, start)[end][1]
            filled = sum(len(s.fills) for s in steps) + (len(ENDINGS[end]) if final else 0)
            text = render(steps, [t["text"] for t in own], start, final)
            out.append((text, sum(s.role != r for s, r in zip(steps, roles)), sum(s.joins for s in steps), filled))
        return pd.DataFrame(out, columns=["text", "relabelled", "merged", "filled"])

    priced = blocks.select("conv", "alone", "part", prices("turns.role").alias("prices"))
    routes = priced.groupBy("conv", "alone").agg(F.sort_array(F.collect_list(F.struct("part", "prices"))).alias("parts"))
    routes = routes.select("conv", "alone", F.inline(chain("parts")))
    b, r = blocks.alias("b"), routes.alias("r")
    same = F.col("b.conv").eqNullSafe(F.col("r.conv")) & F.col("b.alone").eqNullSafe(F.col("r.alone")) & (F.col("b.part") == F.col("r.part"))
    done = b.join(r, same).select("b.conv", "b.part", F.size("turns").alias("turns"), write("turns", "entry", "exit", "last").alias("w"))
    part = F.when(F.col("part") >= (1 << 62) // block - 1, F.lit(-1)).otherwise(F.col("part"))
    return done.select(F.col("conv").alias(id_col), part.alias("part"), "w.text", "turns", "w.relabelled", "w.merged", "w.filled")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations as training text with legal turns."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))
