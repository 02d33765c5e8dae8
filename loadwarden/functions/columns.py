"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions``, so they run inside whole-stage
code generation on the executors; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-to-second interval text as the run log stores it: sign, days, space, HH:MM:SS and
# an optional fraction, e.g. '+00 00:00:10.418876'.
INTERVAL_TEXT = r"^([+-]?)(\d+) (\d{2}):(\d{2}):(\d{2}(\.\d+)?)\z"
# The strict form the run-log table rule accepts: two-digit days and six fraction digits.
INTERVAL_TEXT_STRICT = r"^[+-]\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\z"

SECONDS_TYPE = "decimal(20,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_seconds(c: Column | str) -> Column:
    """Day-to-second interval text to seconds as ``decimal(20,6)``, keeping sign and fraction.

    Days count in full (two days is 172800 s). NULL or unparsable text gives NULL.
    """
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, INTERVAL_TEXT, i)

    whole = (
        part(2).try_cast("bigint") * F.lit(86400)
        + part(3).try_cast("bigint") * F.lit(3600)
        + part(4).try_cast("bigint") * F.lit(60)
    )
    magnitude = whole.cast("decimal(20,0)") + part(5).try_cast("decimal(20,6)")
    signed = F.when(part(1) == "-", -magnitude).otherwise(magnitude)
    return F.when(c.rlike(INTERVAL_TEXT), signed.cast(SECONDS_TYPE))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one instant to another as ``decimal(20,6)``, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return (micros.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(6,6)")).cast(SECONDS_TYPE)


def norm_name(c: Column | str) -> Column:
    """Config names as loads look them up: blanks trimmed, upper case. NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def quoted_or_upper(c: Column | str) -> Column:
    """One part of a qualified name: trimmed, upper-cased unless wrapped in double quotes."""
    t = F.trim(_col(c))
    return F.when(t.rlike('^".*"$'), t).otherwise(F.upper(t))


def qualified_name(owner: Column | str, name: Column | str, link: Column | str | None = None) -> Column:
    """``OWNER.NAME`` or ``OWNER.NAME@LINK``; NULL if the owner or the name is NULL."""
    base = F.concat(quoted_or_upper(owner), F.lit("."), quoted_or_upper(name))
    if link is None:
        return base
    lk = _col(link)
    return F.when(lk.isNull(), base).otherwise(F.concat(base, F.lit("@"), quoted_or_upper(lk)))


def value_text(c: Column | str) -> Column:
    """A value as audit text: strings as stored, numbers in plain decimal, NULL as 'NULL'."""
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))


def byte_length(c: Column | str) -> Column:
    """Length in UTF-8 bytes, as the table rules measure it."""
    return F.octet_length(_col(c))


def _num_text(c: Column) -> Column:
    # Missing numbers render as empty text inside a type spec, as string concatenation
    # that skips NULLs would render them.
    return F.coalesce(c.cast("string"), F.lit(""))


def type_spec(
    data_type: Column | str = "data_type",
    data_length: Column | str = "data_length",
    data_precision: Column | str = "data_precision",
    data_scale: Column | str = "data_scale",
    char_used: Column | str = "char_used",
) -> Column:
    """Canonical type text of a catalog column description, used to compare column types."""
    dt, ln, pr, sc, cu = (_col(x) for x in (data_type, data_length, data_precision, data_scale, char_used))
    base = F.regexp_replace(dt, r"\(\d+\)", "")
    length, prec, scale = _num_text(ln), _num_text(pr), _num_text(sc)
    return (
        F.when(base.isin("VARCHAR2", "NVARCHAR2", "NCHAR", "RAW"), F.concat(base, F.lit("("), length, F.lit(")")))
        .when(
            base == "CHAR",
            F.concat(F.lit("CHAR("), length, F.when(cu == "C", F.lit(" CHAR")).otherwise(F.lit(" BYTE")), F.lit(")")),
        )
        .when(
            base == "NUMBER",
            F.when(pr.isNotNull() & sc.isNotNull(), F.concat(F.lit("NUMBER("), prec, F.lit(","), scale, F.lit(")")))
            .when(pr.isNotNull(), F.concat(F.lit("NUMBER("), prec, F.lit(")")))
            .otherwise(F.lit("NUMBER")),
        )
        .when(base == "FLOAT", F.when(pr.isNotNull(), F.concat(F.lit("FLOAT("), prec, F.lit(")"))).otherwise(F.lit("FLOAT")))
        .when(base == "TIMESTAMP", F.concat(F.lit("TIMESTAMP("), scale, F.lit(")")))
        .when(base == "TIMESTAMP WITH TIME ZONE", F.concat(F.lit("TIMESTAMP("), scale, F.lit(") WITH TIME ZONE")))
        .when(base == "INTERVAL YEAR TO MONTH", F.concat(F.lit("INTERVAL YEAR("), prec, F.lit(") TO MONTH")))
        .when(
            base == "INTERVAL DAY TO SECOND",
            F.concat(F.lit("INTERVAL DAY("), prec, F.lit(") TO SECOND("), scale, F.lit(")")),
        )
        .when(
            base == "UROWID",
            F.when(ln == 4000, F.lit("UROWID")).otherwise(F.concat(F.lit("UROWID("), length, F.lit(")"))),
        )
        .otherwise(base)
    )
