"""Validation and change audit: which rows break the table rules, and what changed?

Table rules become one scan that tags each row with the rules it breaks; key checks
are aggregates; reference checks are joins against the catalog; the change audit is a
diff of consecutive configuration snapshots. None of them looks at one row at a time.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.functions.columns import INTERVAL_TEXT_STRICT, byte_length, norm_name, value_text
from loadwarden.schemas import CONFIG_COLUMNS

Rule = tuple[str, Column]


def _broken(passes: Column) -> Column:
    # A rule whose check evaluates to NULL passes.
    return F.coalesce(~passes, F.lit(False))


def _any_over(cols: Sequence[str], limit: int) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(byte_length(c) > limit, F.lit(False))
    return ~cond


def rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per input row and broken rule: the row's columns plus ``rule``.

    ``rules`` are ``(name, check)`` pairs, where ``check`` is true for a good row. All
    rules run in one projection over one scan; rows that break nothing disappear in the
    explode, and repeated input rows give repeated output rows.
    """
    tags = F.array_compact(F.array(*[F.when(_broken(check), F.lit(name)) for name, check in rules]))
    return df.select(*df.columns, F.explode(tags).alias("rule"))


def not_null_rules(columns: Sequence[str]) -> list[Rule]:
    return [(f"not_null_{c}", F.col(c).isNotNull()) for c in columns]


def config_rules() -> list[Rule]:
    """Rules of the load configuration table, checked on values as stored."""
    archive = ["archive_col_name", "archive_col_oper", "archive_col_value"]
    all_null = F.col(archive[0]).isNull() & F.col(archive[1]).isNull() & F.col(archive[2]).isNull()
    all_set = F.col(archive[0]).isNotNull() & F.col(archive[1]).isNotNull() & F.col(archive[2]).isNotNull()
    return not_null_rules(
        ["source_own", "source_obj", "target_own", "target_obj", "load_order", "load_method", "load_category", "is_active"]
    ) + [
        ("is_active_value", F.col("is_active").isin("Y", "N")),
        ("load_method_value", F.col("load_method").isin("REF", "APD")),
        ("load_category_value", F.col("load_category").isin("MASTER", "SNAPSHOT", "TRACE")),
        ("archive_oper_value", F.col("archive_col_oper").isin("<", ">", "<=", ">=", "<>")),
        ("archive_fields", all_null | (all_set & (F.col("load_method") == "APD"))),
        ("name_length", _any_over(["source_db", "source_own", "source_obj", "target_own", "target_obj", "archive_col_name"], 30)),
        (
            "value_length",
            _any_over(["load_category"], 10) & _any_over(["archive_col_value"], 100) & _any_over(["archive_col_oper"], 2)
            & _any_over(["is_active"], 1) & _any_over(["load_method"], 3),
        ),
        ("load_order_digits", F.col("load_order").between(-9999, 9999)),
    ]


def run_log_rules() -> list[Rule]:
    """Rules of the run-log table."""
    return not_null_rules(["load_inst", "load_owner", "load_object", "num_inserted", "num_deleted", "is_success"]) + [
        ("is_success_value", F.col("is_success").isin("Y", "N")),
        ("num_inserted_nonnegative", F.col("num_inserted") >= 0),
        ("num_deleted_nonnegative", F.col("num_deleted") >= 0),
        ("name_length", _any_over(["load_owner", "load_object"], 30)),
        ("elapsed_format", F.col("elapsed_time").isNull() | F.col("elapsed_time").rlike(INTERVAL_TEXT_STRICT)),
    ]


def change_log_rules() -> list[Rule]:
    """Rules of the configuration change-log table."""
    return not_null_rules(
        ["target_own", "target_obj", "modified_on", "modified_by", "modified_through", "modification_type"]
    ) + [
        ("modification_type_value", F.col("modification_type").isin("INSERT", "UPDATE", "DELETE")),
        ("name_length", _any_over(["target_own", "target_obj"], 30)),
        (
            "value_length",
            _any_over(["modified_by", "modified_through"], 100) & _any_over(["modification_type"], 10)
            & _any_over(["modifications"], 4000),
        ),
    ]


def duplicate_keys(df: DataFrame, keys: Sequence[str], full: Sequence[str] | None = None) -> DataFrame:
    """Key values held by more than one row, with ``rows`` and ``distinct_rows`` (distinct
    full rows among them; 1 means pure repeats). Keys compare as given, NULL as a value."""
    full = list(full or df.columns)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*full)).alias("distinct_rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_config_keys(conf: DataFrame) -> DataFrame:
    """Config key values used more than once or with a NULL part, for the target key and
    the unique (method, order) pair; names normalised as loads look them up."""
    full = F.struct(*CONFIG_COLUMNS)

    def one(name: str, k1: Column, k2: Column) -> DataFrame:
        agg = conf.groupBy(k1.alias("key_1"), k2.alias("key_2")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(full).alias("distinct_rows")
        )
        return agg.where((F.col("rows") > 1) | F.col("key_1").isNull() | F.col("key_2").isNull()).select(
            F.lit(name).alias("key_name"), "key_1", "key_2", "rows", "distinct_rows"
        )

    return one("target", norm_name("target_own"), norm_name("target_obj")).unionByName(
        one("method_order", norm_name("load_method"), F.col("load_order").cast("string"))
    )


def prefixes(c: Column) -> Column:
    """Every non-empty leading substring of a string, as an array."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1))), lambda i: F.substring(c, 1, i))


def link_prefixes(objects: DataFrame) -> DataFrame:
    """Every leading substring of every database link name, once each.

    'A config link exists if some link name starts with it' becomes an equi-join on
    these prefixes, so no prefix comparison needs a nested loop or a broadcast.
    """
    links = objects.where((F.col("object_type") == "DATABASE LINK") & F.col("object_name").isNotNull())
    return links.select(F.explode(prefixes(F.col("object_name"))).alias("link_prefix")).distinct()


def _source_lookup(objects: DataFrame) -> DataFrame:
    """Objects by (owner, name, link prefix), with whether any match is valid.

    Local objects get an empty link prefix so one equi-join covers both cases.
    """
    objs = objects.where(F.col("owner").isNotNull() & F.col("object_name").isNotNull())
    local = objs.where(F.col("db_link").isNull()).select("owner", "object_name", F.lit("").alias("link_prefix"), "status")
    remote = objs.where(F.col("db_link").isNotNull()).select(
        "owner", "object_name", F.explode(prefixes(F.col("db_link"))).alias("link_prefix"), "status"
    )
    return local.unionByName(remote).groupBy("owner", "object_name", "link_prefix").agg(
        F.max(F.col("status") == "VALID").alias("any_valid")
    )


def _normalised_config(conf: DataFrame) -> DataFrame:
    return conf.withColumns({
        "n_db": norm_name("source_db"), "n_own": norm_name("source_own"), "n_obj": norm_name("source_obj"),
        "n_town": norm_name("target_own"), "n_tobj": norm_name("target_obj"),
    })


def _with_source_match(conf: DataFrame, objects: DataFrame) -> DataFrame:
    look = _source_lookup(objects).select(
        F.col("owner").alias("s_owner"), F.col("object_name").alias("s_name"),
        F.col("link_prefix").alias("s_link"), "any_valid",
    )
    c = conf.withColumn("_link_key", F.coalesce(F.col("n_db"), F.lit("")))
    return c.join(
        look,
        (c.n_own == look.s_owner) & (c.n_obj == look.s_name) & (c._link_key == look.s_link),
        "left",
    ).drop("s_owner", "s_name", "s_link", "_link_key")


def dangling_references(conf: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct config rows whose link, source or target is missing from the catalog,
    with the first failing check in that order."""
    cfg = _normalised_config(conf.select(*CONFIG_COLUMNS).distinct())
    lp = link_prefixes(objects).withColumn("link_found", F.lit(True))
    local = objects.where(F.col("db_link").isNull()).select(
        F.col("owner").alias("t_owner"), F.col("object_name").alias("t_name")
    ).distinct().withColumn("target_found", F.lit(True))
    j = _with_source_match(cfg, objects)
    j = j.join(lp, j.n_db == lp.link_prefix, "left").drop("link_prefix")
    j = j.join(local, (j.n_town == local.t_owner) & (j.n_tobj == local.t_name), "left")
    failure = (
        F.when(F.col("n_db").isNotNull() & F.col("link_found").isNull(), F.lit("link"))
        .when(F.col("any_valid").isNull(), F.lit("source"))
        .when(F.col("target_found").isNull(), F.lit("target"))
    )
    return j.select(*CONFIG_COLUMNS, failure.alias("failure")).where(F.col("failure").isNotNull())


SOURCE_KEY = ("source_db", "source_own", "source_obj", "target_own", "target_obj")


def invalid_sources(conf: DataFrame, objects: DataFrame) -> DataFrame:
    """Configured sources, inactive rows included, that are missing or not valid.

    One row per distinct normalised (source, target) with ``status`` missing (no catalog
    match, or a NULL name) or invalid (matches exist and none is VALID).
    """
    cfg = _normalised_config(conf.select(*SOURCE_KEY)).select(
        "n_db", "n_own", "n_obj", "n_town", "n_tobj"
    ).distinct()
    j = _with_source_match(cfg, objects)
    status = F.when(F.col("any_valid").isNull(), F.lit("missing")).when(~F.col("any_valid"), F.lit("invalid"))
    return j.select(
        F.col("n_db").alias("source_db"), F.col("n_own").alias("source_own"), F.col("n_obj").alias("source_obj"),
        F.col("n_town").alias("target_own"), F.col("n_tobj").alias("target_obj"), status.alias("status"),
    ).where(F.col("status").isNotNull())


def validation_report(conf: DataFrame, objects: DataFrame) -> DataFrame:
    """One health line per normalised target: rule, key, reference and source checks.

    Every check is aggregated to one row per target before the joins.
    """
    tgt = [norm_name("target_own").alias("target_own"), norm_name("target_obj").alias("target_obj")]
    rows = conf.groupBy(*tgt).agg(F.count(F.lit(1)).alias("config_rows"))
    rules = (
        rule_violations(conf, config_rules())
        .groupBy(*tgt)
        .agg(F.count_distinct("rule").cast("int").alias("broken_rules"))
    )
    rank = F.when(F.col("failure") == "link", 1).when(F.col("failure") == "source", 2).otherwise(3)
    dangling = dangling_references(conf, objects).groupBy(*tgt).agg(F.min(rank).alias("_d"))
    bad = invalid_sources(conf, objects).groupBy("target_own", "target_obj").agg(
        F.min(F.when(F.col("status") == "missing", 1).otherwise(2)).alias("_s")
    )
    keys = ["target_own", "target_obj"]
    j = rows.join(rules, keys, "left").join(dangling, keys, "left").join(bad, keys, "left")
    dangling_txt = F.when(F.col("_d") == 1, "link").when(F.col("_d") == 2, "source").when(F.col("_d") == 3, "target")
    status_txt = F.when(F.col("_s") == 1, "missing").when(F.col("_s") == 2, "invalid")
    broken = F.coalesce(F.col("broken_rules"), F.lit(0)).cast("int")
    return j.select(
        *keys, F.col("config_rows").cast("bigint"), broken.alias("broken_rules"),
        (F.col("config_rows") > 1).alias("duplicate_key"),
        dangling_txt.alias("dangling"), status_txt.alias("source_status"),
        ((broken == 0) & (F.col("config_rows") <= 1) & dangling_txt.isNull() & status_txt.isNull()).alias("ok"),
    )


def target_tables(conf: DataFrame, objects: DataFrame) -> DataFrame:
    """Each configured target with whether the local catalog has it as a table, and the other
    types of object of that name."""
    wanted = conf.select(norm_name("target_own").alias("owner"), norm_name("target_obj").alias("object_name")).distinct()
    kind = F.col("object_type")
    found = objects.where(F.col("db_link").isNull()).groupBy("owner", "object_name").agg(
        F.max(kind == "TABLE").alias("exists"), F.array_sort(F.collect_set(F.when(kind != "TABLE", kind))).alias("other_types")
    )
    return wanted.join(found, ["owner", "object_name"], "left").select(
        "owner", "object_name", F.coalesce("exists", F.lit(False)).alias("exists"),
        F.coalesce("other_types", F.array().cast("array<string>")).alias("other_types"),
    )


# ---------------------------------------------------------------- change audit

AUDIT_USER = "ETL_AUDIT"
AUDIT_CLIENT = "snapshot-diff"
CHANGE_COLUMNS = (
    "target_own", "target_obj", "modified_on", "modified_by", "modified_through", "modification_type",
    "modifications",
)


def config_versions(snapshots: DataFrame, current: DataFrame, as_of: _dt.datetime | str) -> DataFrame:
    """All configuration copies as ``(version_ts, twelve columns)``: the snapshots, and the
    current configuration as the copy taken at ``as_of``."""
    from loadwarden.operators.monitoring import ntz

    cur = current.select(ntz(as_of).alias("version_ts"), *CONFIG_COLUMNS)
    return snapshots.select(F.col("snap_ts").alias("version_ts"), *CONFIG_COLUMNS).unionByName(cur)


def _pair_sides(versions: DataFrame) -> DataFrame:
    """Each distinct row of each copy, placed on the old side of the pair it starts and the
    new side of the pair it ends; a pair is named by its newer copy's time."""
    rows = versions.select("version_ts", F.struct(*CONFIG_COLUMNS).alias("row")).distinct()
    # The list of copy times is one row per copy, so ordering it in one task is cheap.
    times = versions.select("version_ts").distinct()
    order = times.select(
        "version_ts", F.lead("version_ts").over(Window.orderBy("version_ts")).alias("next_ts")
    )
    old = rows.join(order, "version_ts").where(F.col("next_ts").isNotNull()).select(
        F.col("next_ts").alias("pair_ts"), "row", F.lit(True).alias("is_old")
    )
    ends = order.select(F.col("next_ts").alias("version_ts")).where(F.col("version_ts").isNotNull())
    new = rows.join(ends, "version_ts").select(
        F.col("version_ts").alias("pair_ts"), "row", F.lit(False).alias("is_old")
    )
    both = old.unionByName(new).withColumns({
        "k_own": norm_name(F.col("row.target_own")), "k_obj": norm_name(F.col("row.target_obj")),
    })
    return both.groupBy("pair_ts", "k_own", "k_obj", "row").agg(
        F.max("is_old").alias("in_old"), F.max(~F.col("is_old")).alias("in_new")
    )


def _key_summary(per_row: DataFrame) -> DataFrame:
    return per_row.groupBy("pair_ts", "k_own", "k_obj").agg(
        F.sum(F.col("in_old").cast("int")).alias("n_old"),
        F.sum(F.col("in_new").cast("int")).alias("n_new"),
        F.max(F.when(F.col("in_old") & ~F.col("in_new"), F.col("row"))).alias("old_row"),
        F.max(F.when(F.col("in_new") & ~F.col("in_old"), F.col("row"))).alias("new_row"),
    )


def _updates(summary: DataFrame) -> DataFrame:
    return summary.where(
        (F.col("n_old") == 1) & (F.col("n_new") == 1) & F.col("old_row").isNotNull() & F.col("new_row").isNotNull()
    )


def column_changes(versions: DataFrame) -> DataFrame:
    """For keys with exactly one distinct row on each side of a pair of copies, one row per
    column whose value differs (NULL equals NULL), with old and new value as text."""
    upd = _updates(_key_summary(_pair_sides(versions)))
    items = F.array(*[
        F.struct(
            F.lit(c.upper()).alias("column_name"),
            F.lit(i + 1).alias("column_position"),
            F.col(f"old_row.{c}").cast("string").alias("old_value"),
            F.col(f"new_row.{c}").cast("string").alias("new_value"),
            (~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}"))).alias("differs"),
        )
        for i, c in enumerate(CONFIG_COLUMNS)
    ])
    return (
        upd.select("pair_ts", "k_own", "k_obj", F.explode(items).alias("c"))
        .where(F.col("c.differs"))
        .select(
            F.col("pair_ts").alias("modified_on"), F.col("k_own").alias("target_own"), F.col("k_obj").alias("target_obj"),
            "c.column_name", F.col("c.column_position").cast("int").alias("column_position"), "c.old_value", "c.new_value",
        )
    )


def change_log(versions: DataFrame, author: str = AUDIT_USER, client: str = AUDIT_CLIENT) -> DataFrame:
    """Change-log rows between consecutive copies: UPDATE with ``COLUMN: old>new`` items for
    keys with one distinct row on each side, else INSERT and DELETE with all values.

    ``author`` and ``client`` say who changed the configuration and through which program;
    the log keeps 100 characters of each."""
    per_row = _pair_sides(versions)
    summary = _key_summary(per_row)
    upd = _updates(summary)
    items = [
        F.when(~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}")),
               F.concat(F.lit(f"{c.upper()}: "), value_text(f"old_row.{c}"), F.lit(">"), value_text(f"new_row.{c}")))
        for c in CONFIG_COLUMNS
    ]
    updates = upd.select(
        "pair_ts", "k_own", "k_obj", F.lit("UPDATE").alias("modification_type"), F.concat_ws(",", *items).alias("modifications")
    )
    singles = per_row.where(F.col("in_old") != F.col("in_new")).join(
        upd.select("pair_ts", "k_own", "k_obj"), ["pair_ts", "k_own", "k_obj"], "left_anti"
    )
    all_values = F.concat_ws(",", *[value_text(f"row.{c}") for c in CONFIG_COLUMNS])
    others = singles.select(
        "pair_ts", "k_own", "k_obj",
        F.when(F.col("in_old"), F.lit("DELETE")).otherwise(F.lit("INSERT")).alias("modification_type"),
        all_values.alias("modifications"),
    )
    return updates.unionByName(others).select(
        F.col("k_own").alias("target_own"), F.col("k_obj").alias("target_obj"), F.col("pair_ts").alias("modified_on"),
        F.lit(author[:100]).alias("modified_by"), F.lit(client[:100]).alias("modified_through"),
        "modification_type", "modifications",
    )


def drift_summary(changes: DataFrame) -> DataFrame:
    """Per target and column: how often the column changed, and when first and last."""
    return changes.groupBy("target_own", "target_obj", "column_name").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min("modified_on").alias("first_changed"),
        F.max("modified_on").alias("last_changed"),
    )
