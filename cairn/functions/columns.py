"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**32, the range of the 8-hex-digit seeded hash.
HASH_RANGE = 4294967296.0

# Plain decimal numbers; words such as NaN and suffixes such as 1d are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def missing_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that one test finds every missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def seeded_hash(key: Column | str, seed: int) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer.

    The same text hash is easy to state in any SQL engine, so splits and folds
    agree across engines and runs.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(key: Column | str, seed: int) -> Column:
    """A value in [0, 1) that is a pure function of key and seed."""
    return seeded_hash(key, seed) / F.lit(HASH_RANGE)


def json_kind(v: Column) -> Column:
    """Upper-case JSON kind of a variant: OBJECT, ARRAY, STRING, NUMBER, BOOLEAN, NULL.

    A missing path gives SQL NULL, a JSON null gives 'NULL'.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(s.startswith("OBJECT"), F.lit("OBJECT"))
        .when(s.startswith("ARRAY"), F.lit("ARRAY"))
        .when(s == "STRING", F.lit("STRING"))
        .when(s == "BOOLEAN", F.lit("BOOLEAN"))
        .when(s == "VOID", F.lit("NULL"))
        .when(
            s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | s.startswith("DECIMAL"),
            F.lit("NUMBER"),
        )
        .otherwise(s)
    )


def first_error(*checks: tuple[Column, str]) -> Column:
    """The label of the first check whose condition holds, else NULL."""
    expr = None
    for cond, label in checks:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def round_half_even(c: Column, digits: int) -> Column:
    """Round like NumPy: half to even at the given number of decimals."""
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def strip(text: Column) -> Column:
    """``text`` without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def hour_of(ts: str) -> Column:
    """The wall-clock hour of a naive timestamp, still naive."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def merged_variance(parts: str, mean: Column) -> Column:
    """Population variance of groups given as array<struct<n, mean, squares>>, merged around their common ``mean``.

    ``squares`` is a group's sum of squares around its own mean, so no digits are lost when means are large.
    """
    add = lambda total, p: total + p["squares"] + p["n"] * F.pow(p["mean"] - mean, F.lit(2.0))
    n = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, p: total + p["n"])
    return F.aggregate(parts, F.lit(0.0), add) / n
