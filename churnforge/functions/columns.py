"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, tabs included (trim() keeps tabs).
_EDGE_SPACE = r"^\s+|\s+$"
# A finite decimal number: optional sign, digits with an optional point.
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

MACHINE_EPSILON = 2.220446049250313e-16


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def folded(c: str | Column) -> Column:
    """Stripped, lower-cased text: the form used to compare dirty text."""
    return F.lower(strip_ws(c))


def canonical_text(c: str | Column, values: Iterable[str], otherwise: Column | None = None) -> Column:
    """Map text to the canonical spelling it matches ignoring case and padding.

    Text matching none of ``values`` becomes ``otherwise`` (null by default).
    """
    key = folded(c)
    expr = None
    for v in values:
        cond = key == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return F.lit(None).cast("string") if otherwise is None else otherwise
    return expr.otherwise(otherwise) if otherwise is not None else expr


def parse_decimal(c: str | Column) -> Column:
    """Stripped text read as a finite decimal number, else null."""
    s = strip_ws(c)
    number = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def yes_no_flag(c: str | Column) -> Column:
    """1 for yes, 0 for no (ignoring case and padding), else null."""
    key = folded(c)
    return F.when(key == "yes", F.lit(1)).when(key == "no", F.lit(0)).cast("bigint")


def binarize_label(c: str | Column, positives: Iterable[str] = ("yes", "1", "true")) -> Column:
    """A label as a whole number: numbers lose their fraction; of other values, stripped and lower-cased, the listed ones are 1, the rest 0."""
    label = col_of(c)
    text = F.when(folded(label.cast("string")).isin(list(positives)), 1).otherwise(0)
    return F.when(F.typeof(label).isin("string", "boolean"), text).otherwise(label.try_cast("double").try_cast("bigint")).cast("bigint")


def round_half_even(c: str | Column, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, ties to even, on the scaled value (0.125 -> 0.12)."""
    scale = float(10 ** decimals)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def valid_score(c: str | Column) -> Column:
    """True for a usable score: not null and not NaN."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def null_if_nan(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col_of(c)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def hash_order(seed: int | str, *key_cols: str | Column) -> Column:
    """A seeded pseudo-random order key that depends only on the row's key.

    md5 of ``seed:key`` is the same on every cluster layout and file order, so
    splits, folds and samples drawn from it are reproducible.
    """
    parts = [F.lit(str(seed))] + [col_of(k).cast("string") for k in key_cols]
    return F.md5(F.concat_ws(":", *parts))


def hash_unit(seed: int | str, *key_cols: str | Column) -> Column:
    """A seeded uniform number in [0, 1) drawn from the row key (first 13 hex digits of md5)."""
    h = hash_order(seed, *key_cols)
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def hash_bucket(seed: int | str, buckets_hex_digits: int, *key_cols: str | Column) -> Column:
    """Leading hex digits of the seeded hash as an integer bucket; monotone in hash order."""
    h = hash_order(seed, *key_cols)
    return F.conv(F.substring(h, 1, buckets_hex_digits), 16, 10).cast("long")
