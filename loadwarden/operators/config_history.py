"""Take the load configuration back to an earlier instant by undoing its logged changes.

Undoing runs from the newest change to the oldest, and what a change does depends on where a row stands
at that point: an update may have given it another target. No task replays that order. Insertions,
deletions and changes of target cut the log of each target into stretches. Within a stretch the oldest
value of each column wins, and rows that move on to another target's log follow pointers from stretch to
stretch, twice as far in each round.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.functions.columns import norm_name
from loadwarden.operators.monitoring import ntz
from loadwarden.schemas import CONFIG_COLUMNS
from loadwarden.session import checkpoint, checkpoint_counting

_KEY = ("own", "obj")
_PLACE = ("own", "obj", "at")
# How an update names a change of one column, and the operators that a purge setting may have.
_ITEM = r"(?s)^([A-Z_]+): ([^>]*)>"
_OPERATOR = r"(<=|>=|<>|<|>|NULL)"
_OPERATOR_ITEM = rf"^ARCHIVE_COL_OPER: {_OPERATOR}>{_OPERATOR}\z"


def _logged(text: Column) -> Column:
    return F.when(text != "NULL", text)


def _readable(column: Column, value: Column) -> Column:
    """Whether a logged value fits its column: only the load order must be an integer."""
    number = value.rlike(r"^-?[0-9]+\z") & value.try_cast("int").isNotNull()
    return (column != "load_order") | (value == "NULL") | number


def _old_values(text: Column) -> Column:
    """The values before an update, by column name: the first readable item of each column."""
    def item(one: Column) -> Column:
        name = F.lower(F.regexp_extract(one, _ITEM, 1))
        operator = F.regexp_extract(one, _OPERATOR_ITEM, 1)
        value = F.when(name == "archive_col_oper", F.nullif(operator, F.lit(""))).when(one.rlike(_ITEM), F.regexp_extract(one, _ITEM, 2))
        return F.struct(name.alias("name"), F.when(_readable(name, value), value).alias("value"))

    items = F.transform(F.split(text, ",", -1), item)
    readable = lambda c: lambda x: (x["name"] == c) & x["value"].isNotNull()
    firsts = [F.get(F.filter(items, readable(c)), F.lit(0)) for c in CONFIG_COLUMNS]
    found = F.array_compact(F.array(*[F.when(f.isNotNull(), F.struct(F.lit(c), _logged(f["value"]))) for c, f in zip(CONFIG_COLUMNS, firsts)]))
    return F.map_from_entries(found)


def undoable_changes(changes: DataFrame, since: _dt.datetime | str) -> DataFrame:
    """Logged changes at or after ``since`` with what undoing each takes.

    ``effect`` is ``drop`` (an insertion), ``put`` (a deletion, whose row is in ``old``), ``set`` (an
    update, whose old values are in ``old``) or NULL for a change that cannot be undone, with ``problem``.
    """
    kind, values = F.upper("modification_type"), F.split("modifications", ",", -1)
    whole = (F.size(values) == len(CONFIG_COLUMNS)) & _readable(F.lit("load_order"), F.get(values, F.lit(CONFIG_COLUMNS.index("load_order"))))
    row = F.map_from_arrays(F.array(*map(F.lit, CONFIG_COLUMNS)), F.transform(values, _logged))
    old = F.when((kind == "DELETE") & whole, row).when(kind == "UPDATE", _old_values(F.col("modifications")))
    tagged = changes.where(F.col("modified_on") >= ntz(since)).withColumn("old", old)
    effect = F.when(kind == "INSERT", "drop").when(F.size("old") > 0, F.when(kind == "DELETE", "put").otherwise("set"))
    problem = F.when(~kind.isin("INSERT", "UPDATE", "DELETE"), "unknown type").when(
        effect.isNull(), F.when(kind == "DELETE", "not a whole row").otherwise("no readable item")
    )
    return tagged.withColumns({"effect": effect, "problem": problem})


def _target(values: Column, own: Column, obj: Column) -> list[Column]:
    """The target of a row after it takes ``values``."""
    return [F.when(F.map_contains_key(values, c), norm_name(values[c])).otherwise(now) for c, now in (("target_own", own), ("target_obj", obj))]


def _over(older: Column, newer: Column) -> Column:
    return F.map_concat(F.map_filter(newer, lambda k, v: ~F.map_contains_key(older, k)), older)


def _fates(edits: DataFrame, arrivals: DataFrame) -> DataFrame:
    """What happens to a row that stands at a place (target and instant) until the end.

    ``old`` holds the values it takes and ``gone`` says whether it vanishes.
    """
    own, obj = _target(F.col("old"), F.col("own"), F.col("obj"))
    placed = edits.withColumns({"new_own": own, "new_obj": obj})
    moves = (F.col("effect") == "set") & ~(F.col("new_own").eqNullSafe(F.col("own")) & F.col("new_obj").eqNullSafe(F.col("obj")))
    placed = placed.withColumn("cuts", (F.col("effect") != "set") | moves)
    moved = placed.where(moves).select(F.col("new_own").alias("own"), F.col("new_obj").alias("obj"), "at")
    starts = arrivals.unionByName(moved).dropna(subset=list(_KEY)).distinct()
    both = placed.unionByName(starts.withColumn("waits", F.lit(True)), allowMissingColumns=True)
    # Ascending in time, a row waiting at a place comes before the change of that instant, so it is
    # past that change already.
    order = [F.col("at"), F.col("waits").desc_nulls_last()]
    cut = F.coalesce(F.col("cuts").cast("int"), F.lit(0))
    both = both.withColumn("stretch", F.sum(cut).over(Window.partitionBy(*_KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    older = Window.partitionBy(*_KEY, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    first = lambda c: F.first(F.when((F.col("effect") == "set") & F.map_contains_key("old", F.lit(c)), F.struct(F.col("old")[c].alias("value"))), True).over(older)
    end = F.first(F.when(F.col("cuts"), F.struct("effect", "new_own", "new_obj", "at")), True).over(older)
    known = both.select(*_PLACE, "waits", end.alias("end"), *[first(c).alias(f"_{c}") for c in CONFIG_COLUMNS]).where("waits")
    old = F.map_from_entries(F.array_compact(F.array(*[F.when(F.col(f"_{c}").isNotNull(), F.struct(F.lit(c), F.col(f"_{c}.value"))) for c in CONFIG_COLUMNS])))
    further = (F.col("end.effect") == "set") & F.col("end.new_own").isNotNull() & F.col("end.new_obj").isNotNull()
    fates = known.select(
        *_PLACE, old.alias("old"), F.coalesce(F.col("end.effect") != "set", F.lit(False)).alias("gone"),
        F.when(further, F.struct(F.col("end.new_own").alias("own"), F.col("end.new_obj").alias("obj"), F.col("end.at").alias("at"))).alias("next"),
    )
    fates, left = checkpoint_counting(fates, F.col("next").isNotNull())
    while left:
        then = fates.select(F.struct(*_PLACE).alias("next"), F.col("old").alias("old_"), F.col("gone").alias("gone_"), F.col("next").alias("next_"))
        fates = fates.join(then, "next", "left").select(
            *_PLACE, F.when(F.col("old_").isNull(), F.col("old")).otherwise(_over(F.col("old_"), F.col("old"))).alias("old"),
            F.coalesce("gone_", "gone").alias("gone"), F.col("next_").alias("next"),
        )
        fates, left = checkpoint_counting(fates, F.col("next").isNotNull())
    return fates.drop("next")


def restore_config(conf: DataFrame, changes: DataFrame, since: _dt.datetime | str) -> DataFrame:
    """The configuration as it stood just before ``since``, repeated rows included.

    ``conf`` is the present configuration and ``changes`` its log. A change concerns the rows that have
    its target at that point, names trimmed and upper-cased. Changes that :func:`undoable_changes`
    reports with a problem change nothing.
    """
    kind, text = F.upper("modification_type"), F.coalesce("modifications", F.lit(""))
    edits = undoable_changes(changes, since).where(F.col("effect").isNotNull())
    edits = edits.select(
        norm_name("target_own").alias("own"), norm_name("target_obj").alias("obj"),
        F.struct(F.col("modified_on").alias("on"), kind.alias("kind"), text.alias("text")).alias("at"), "effect", "old",
    )
    # Maps cannot be grouped, but equal places have equal effects.
    edits = checkpoint(edits.groupBy(*_PLACE).agg(F.first("effect").alias("effect"), F.first("old").alias("old"), F.count("*").alias("times")))
    now = F.struct(ntz("9999-12-31 00:00:00").alias("on"), F.lit("").alias("kind"), F.lit("").alias("text"))
    values = F.map_from_entries(F.array(*[F.struct(F.lit(c), F.col(c).cast("string")) for c in CONFIG_COLUMNS]))
    stored = conf.select(norm_name("target_own").alias("own"), norm_name("target_obj").alias("obj"), now.alias("at"), values.alias("row"))
    own, obj = _target(F.col("old"), F.lit(None), F.lit(None))
    # A repeated deletion finds the row that it has just put back, unless that has another target.
    times = F.when(own.eqNullSafe(F.col("own")) & obj.eqNullSafe(F.col("obj")), 1).otherwise(F.col("times")).cast("int")
    back = edits.where("effect = 'put'").select(own.alias("own"), obj.alias("obj"), "at", F.explode(F.array_repeat("old", times)).alias("row"))
    rows = stored.unionByName(back)
    fates = _fates(edits, rows.select(*_PLACE))
    same = [rows[c] == fates[c] for c in _PLACE]
    ended = rows.join(fates, same, "left").where(~F.coalesce("gone", F.lit(False)))
    final = F.when(F.col("old").isNull(), F.col("row")).otherwise(_over(F.col("old"), F.col("row")))
    kinds = dict(conf.dtypes)
    return ended.select(final.alias("row")).select(*[F.col("row")[c].cast(kinds[c]).alias(c) for c in CONFIG_COLUMNS])
