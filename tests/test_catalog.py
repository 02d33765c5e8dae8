from __future__ import annotations

import pytest

from loadwarden.functions.columns import type_spec


COLS = "owner string, table_name string, column_name string, column_id int, data_type string, data_length int, data_precision int, data_scale int, char_used string, hidden_column string"
OBJS = "db_link string, owner string, object_name string, object_type string, status string, comments string"


def _col(owner, table, name, dtype, length=None, prec=None, scale=None):
    return (owner, table, name, 1, dtype, length, prec, scale, None, "NO")


@pytest.mark.parametrize(
    "dtype,length,prec,scale,char,expected",
    [
        ("VARCHAR2", 30, None, None, "B", "VARCHAR2(30)"),
        ("NVARCHAR2", 30, None, None, "C", "NVARCHAR2(30)"),
        ("NCHAR", 30, None, None, None, "NCHAR(30)"),
        ("RAW", 30, None, None, None, "RAW(30)"),
        ("CHAR", 3, None, None, "C", "CHAR(3 CHAR)"),
        ("CHAR", 3, None, None, "B", "CHAR(3 BYTE)"),
        ("NUMBER", 22, 10, 2, None, "NUMBER(10,2)"),
        ("NUMBER", 22, 10, None, None, "NUMBER(10)"),
        ("NUMBER", 22, None, None, None, "NUMBER"),
        ("FLOAT", 22, 126, None, None, "FLOAT(126)"),
        ("FLOAT", 22, None, None, None, "FLOAT"),
        ("TIMESTAMP(6)", 11, None, 6, None, "TIMESTAMP(6)"),
        ("TIMESTAMP(3) WITH TIME ZONE", 13, None, 3, None, "TIMESTAMP(3) WITH TIME ZONE"),
        ("TIMESTAMP(6) WITH LOCAL TIME ZONE", 11, None, 6, None, "TIMESTAMP WITH LOCAL TIME ZONE"),
        ("INTERVAL YEAR(2) TO MONTH", 5, 2, 0, None, "INTERVAL YEAR(2) TO MONTH"),
        ("INTERVAL DAY(2) TO SECOND(6)", 11, 2, 6, None, "INTERVAL DAY(2) TO SECOND(6)"),
        ("UROWID", 4000, None, None, None, "UROWID"),
        ("UROWID", 100, None, None, None, "UROWID(100)"),
        ("BINARY_DOUBLE", 8, None, None, None, "BINARY_DOUBLE"),
        ("DATE", 7, None, None, None, "DATE"),
        ("STOCK_T", 1, None, None, None, "STOCK_T"),
    ],
)
def test_type_spec_cases(spark, dtype, length, prec, scale, char, expected):
    df = spark.createDataFrame([(dtype, length, prec, scale, char)], "data_type string, data_length int, data_precision int, data_scale int, char_used string")
    assert df.select(type_spec()).first()[0] == expected


def test_qualified_name_keeps_quoted_parts(spark):
    from loadwarden.functions.columns import qualified_name

    df = spark.createDataFrame([(" dwh ", '"Mixed Case"', "lnk"), ("a", None, None)], "o string, n string, l string")
    got = [r[0] for r in df.select(qualified_name("o", "n", "l")).collect()]
    assert got == ['DWH."Mixed Case"@LNK', None]


def test_retype_keeps_table_when_values_would_be_lost(spark, fresh_work):
    from loadwarden.plans.retype import retype_column
    from loadwarden.plans.storage import TableStore

    store = TableStore(spark)
    store.replace("t", spark.createDataFrame([("1", 1.5), ("22", 2.0), (None, None)], "a string, b double"))
    assert retype_column(store, "t", "b", "int").status == "kept"
    assert retype_column(store, "t", "a", "varchar(1)").status == "kept"
    ok = retype_column(store, "t", "a", "int")
    assert ok.status == "retyped" and ok.rows == 3
    assert dict(store.read("t").dtypes)["a"] == "int"
    assert store.read("t").count() == 3
    empty = TableStore(spark)
    empty.replace("e", spark.createDataFrame([], "x string"))
    assert retype_column(empty, "e", "x", "date").status == "retyped"
    assert dict(empty.read("e").dtypes)["x"] == "date"
