from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from loadwarden.jobs import quality as jobs
from loadwarden.operators.config_history import restore_config, undoable_changes
from loadwarden.schemas import CONFIG_CHANGES, CONFIG_COLUMNS, LOAD_CONFIG
from loadwarden.sources.tables import read_table
from tests.conftest import sf_dir

SINCE = dt.datetime(2026, 6, 1)


def _norm(name):
    return None if name is None else name.strip(" ").upper()


def _integer(text):
    return text == "NULL" or re.fullmatch(r"-?[0-9]+", text) and abs(int(text)) < 1 << 31


def replay(conf, changes):
    """Undo one change after the other."""
    rows = [dict(zip(CONFIG_COLUMNS, r)) for r in conf]
    log = [c for c in changes if c[2] >= SINCE]
    for own, obj, _, _, _, kind, text in sorted(log, key=lambda c: (c[2], c[5].upper(), c[6] or ""), reverse=True):
        kind, text = kind.upper(), text or ""
        here = [r for r in rows if (_norm(r["target_own"]), _norm(r["target_obj"])) == (_norm(own), _norm(obj))]
        values = text.split(",")
        value = lambda c, v: None if v == "NULL" else int(v) if c == "load_order" else v
        if kind == "INSERT" or kind == "DELETE" and len(values) == 12 and _integer(values[5]):
            rows = [r for r in rows if not any(r is h for h in here)]
            if kind == "DELETE":
                rows.append({c: value(c, v) for c, v in zip(CONFIG_COLUMNS, values)})
        elif kind == "UPDATE":
            done = set()
            for item in values:
                name, sep, rest = item.partition(": ")
                old, arrow, _ = rest.partition(">")
                if name == "ARCHIVE_COL_OPER":
                    m = re.fullmatch("(<=|>=|<>|<|>|NULL)>(<=|>=|<>|<|>|NULL)", rest)
                    old, arrow = (m[1], ">") if m else ("", "")
                column = name.lower()
                if sep and arrow and name.isupper() and column in CONFIG_COLUMNS and column not in done and (column != "load_order" or _integer(old)):
                    done.add(column)
                    for r in here:
                        r[column] = value(column, old)
    return sorted(map(repr, (tuple(r.values()) for r in rows)))


def made_up_log(seed):
    """Invented rows and changes, with targets that change, repeats and unreadable texts."""
    rng = random.Random(seed)
    pick = {
        "target_own": ["A", "B", " a", "NULL"], "target_obj": ["T", "U", "V", "t "], "load_order": ["1", "-2", "x", "NULL", ""],
        "archive_col_oper": ["<", ">", "<>", ">=", "NULL", "="], "load_method": ["REF", "APD", "NULL"],
    }
    value = lambda c: rng.choice(pick.get(c, ["p", "q", "NULL"]))
    row = lambda: [value(c) for c in CONFIG_COLUMNS]
    stored = [[None if v == "NULL" else v for v in row()] for _ in range(12)]
    for r in stored:
        r[5] = rng.choice([1, 2, None])
    changes = []
    for i in range(40):
        kind = rng.choice(["UPDATE"] * 7 + ["update", "INSERT", "DELETE", "DELETE", "MODIFY"])
        items = [f"{c.upper()}: {value(c)}>{value(c)}" for c in rng.choices([*pick, "target_obj", "source_db"], k=rng.randrange(1, 5))]
        text = ",".join(items if kind.upper() == "UPDATE" else row()[: rng.choice([12, 12, 12, 11])])
        on = SINCE + dt.timedelta(hours=i - 3)
        changes += [(rng.choice(["A", "B", "a "]), rng.choice("TUV"), on, "me", "x", kind, rng.choice([text] * 9 + [None]))] * rng.choice([1, 1, 1, 2])
    return stored, changes


@pytest.mark.parametrize("seed", range(4))
def test_equals_undoing_one_change_after_the_other(spark, seed):
    stored, changes = made_up_log(seed)
    out = restore_config(spark.createDataFrame(stored, LOAD_CONFIG), spark.createDataFrame(changes, CONFIG_CHANGES), SINCE)
    assert out.schema == LOAD_CONFIG
    assert sorted(repr(tuple(r)) for r in out.collect()) == replay(stored, changes)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restores_the_stored_configuration(spark, fresh_work, scale):
    conf, changes = (read_table(spark, sf_dir(scale), t) for t in ("load_config", "config_changes"))
    out = jobs.restore_config_as_of(spark, sf_dir(scale))
    assert sorted(repr(tuple(r)) for r in out.collect()) == replay(conf.collect(), changes.collect())


def test_reports_what_cannot_be_undone(spark):
    log = [("A", "T", SINCE, "me", "x", kind, text) for kind, text in (("MODIFY", "p"), ("DELETE", "1,2"), ("UPDATE", None), ("UPDATE", "LOAD_ORDER: x>1"), ("insert", None))]
    out = undoable_changes(spark.createDataFrame(log, CONFIG_CHANGES), SINCE)
    assert [r.problem for r in out.collect()] == ["unknown type", "not a whole row", "no readable item", "no readable item", None]
