from __future__ import annotations

import random
import re
from itertools import product

from loadwarden.llm.chat_format import ENDINGS, FILL, FILLS, GUESS, MERGE, RELABEL, ROLES, START, cheapest, format_conversations

# The conversations here are made up for the tests.
LEGAL = re.compile(r"(s)?(ua)+")


def every_repair(roles):
    """Least cost over all ways to give the turns roles and merge or separate them."""
    best = float("inf")
    for labels in product(ROLES, repeat=len(roles)):
        for joins in product((False, True), repeat=len(roles)):
            state, cost = START, 0
            for role, label, join in zip(roles, labels, joins):
                cost += 0 if role == label else RELABEL if role in ROLES else GUESS
                if join and label == state:
                    cost += MERGE
                elif not join and (state, label) in FILLS:
                    cost += FILL * len(FILLS[state, label])
                else:
                    cost = float("inf")
                state = label
            best = min(best, cost + FILL * len(ENDINGS[state]))
    return best


def test_cost_is_the_least_of_all_repairs():
    rng = random.Random(0)
    for _ in range(60):
        roles = [rng.choice((*ROLES, None)) for _ in range(rng.randrange(1, 5))]
        ends = cheapest(roles, START)
        assert min(cost + FILL * len(ENDINGS[end]) for end, (cost, _) in ends.items()) == every_repair(roles)


def made_up(seed):
    rng = random.Random(seed)
    return [(c, t, rng.choice(("user", "assistant", "system", "User ", None, "bot")), f"t{c}.{t}") for c in range(40) for t in range(rng.randrange(1, 14))]


def test_rendered_turns_are_legal_and_keep_every_text(spark):
    rows = made_up(1)
    turns = spark.createDataFrame(rows + rows[:9], "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in format_conversations(turns).collect()}
    parts = format_conversations(turns, block=3).collect()
    for conv in range(40):
        own = [r for r in rows if r[0] == conv]
        text = whole[conv].text
        assert LEGAL.fullmatch("".join(re.findall(r"<\|([sua])\w*\|>\n", text)))
        assert re.findall(r"t\d+\.\d+", text) == [r[3] for r in own]
        joined = "".join(r.text for r in sorted((p for p in parts if p.conv_id == conv), key=lambda r: r.part))
        price = lambda rs: sum(MERGE * r.merged + FILL * r.filled for r in rs)
        assert LEGAL.fullmatch("".join(re.findall(r"<\|([sua])\w*\|>\n", joined)))
        assert re.findall(r"t\d+\.\d+", joined) == [r[3] for r in own] and price([whole[conv]]) >= 0


def test_odd_rows(spark):
    rows = [(1, 0, "user", "hi", 1), (1, 0, "user", "hi", 1), (1, None, "assistant", None, 1), (None, 0, "user", "a", 1), (None, 0, "user", "b", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    got = sorted((str(r.conv_id), r.part, r.text) for r in format_conversations(turns).collect())
    alone = "<|user|>\n{}<|end|>\n<|assistant|>\n<|end|>\n"
    assert got == [("1", -1, "<|end|>\n<|assistant|>\n<|end|>\n"), ("1", 0, "<|user|>\nhi"), ("None", 0, alone.format("a")), ("None", 0, alone.format("b"))]
    assert format_conversations(turns.limit(0)).collect() == []
