"""Declared schemas of the warehouse operations tables.

Every reader passes one of these to ``spark.read.schema`` so that nothing is
inferred from the data and a file with a drifted schema fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampNTZType()
D = T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONFIG_COLUMNS = (
    "source_db", "source_own", "source_obj", "target_own", "target_obj", "load_order",
    "load_method", "load_category", "is_active", "archive_col_name", "archive_col_oper",
    "archive_col_value",
)

LOAD_CONFIG = _struct(
    ("source_db", S), ("source_own", S), ("source_obj", S), ("target_own", S), ("target_obj", S),
    ("load_order", I), ("load_method", S), ("load_category", S), ("is_active", S),
    ("archive_col_name", S), ("archive_col_oper", S), ("archive_col_value", S),
)

CONFIG_SNAPSHOTS = T.StructType([T.StructField("snap_ts", TS, True)] + LOAD_CONFIG.fields)

CONFIG_CHANGES = _struct(
    ("target_own", S), ("target_obj", S), ("modified_on", TS), ("modified_by", S),
    ("modified_through", S), ("modification_type", S), ("modifications", S),
)

LOAD_RUNS = _struct(
    ("load_inst", TS), ("load_owner", S), ("load_object", S), ("num_inserted", L),
    ("num_deleted", L), ("is_success", S), ("elapsed_time", S),
)

RUN_ERRORS = _struct(
    ("created_on", TS), ("created_by", S), ("code", I), ("message", S), ("description", S),
    ("call_stack", S), ("error_stack", S), ("error_trace", S), ("session_id", L),
    ("session_user", S), ("application", S), ("ip_address", S), ("auth_method", S),
)

METRIC_SAMPLES = _struct(
    ("db_name", S), ("instance_number", I), ("snap_id", L), ("begin_time", TS),
    ("end_time", TS), ("metric_name", S), ("metric_unit", S), ("average", D),
)

CATALOG_OBJECTS = _struct(
    ("db_link", S), ("owner", S), ("object_name", S), ("object_type", S), ("status", S),
    ("comments", S),
)

CATALOG_COLUMNS = _struct(
    ("owner", S), ("table_name", S), ("column_name", S), ("column_id", I), ("data_type", S),
    ("data_length", I), ("data_precision", I), ("data_scale", I), ("char_used", S),
    ("hidden_column", S),
)

CATALOG_CONSTRAINTS = _struct(
    ("owner", S), ("table_name", S), ("constraint_name", S), ("constraint_type", S),
    ("status", S),
)

CONSTRAINT_COLUMNS = _struct(
    ("owner", S), ("table_name", S), ("constraint_name", S), ("column_name", S),
    ("position", I),
)

CATALOG_TYPES = _struct(
    ("owner", S), ("type_name", S), ("typecode", S), ("predefined", S), ("instantiable", S),
)

TABLE_ROWS = T.StructType(_struct(("owner", S), ("object_name", S)).fields + [T.StructField("row_values", T.ArrayType(S), True)])

HIERARCHY_EDGES = _struct(("id", L), ("prior_id", L), ("yield", T.DecimalType(3, 2)))

TABLES: dict[str, T.StructType] = {
    "load_config": LOAD_CONFIG,
    "config_snapshots": CONFIG_SNAPSHOTS,
    "config_changes": CONFIG_CHANGES,
    "load_runs": LOAD_RUNS,
    "run_errors": RUN_ERRORS,
    "metric_samples": METRIC_SAMPLES,
    "catalog_objects": CATALOG_OBJECTS,
    "catalog_columns": CATALOG_COLUMNS,
    "catalog_constraints": CATALOG_CONSTRAINTS,
    "constraint_columns": CONSTRAINT_COLUMNS,
    "catalog_types": CATALOG_TYPES,
    "table_rows": TABLE_ROWS,
    "hierarchy_edges": HIERARCHY_EDGES,
}
