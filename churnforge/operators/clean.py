"""Cleaning operators: deduplicate, canonicalise text, type numbers, fill gaps.

Every operator is a projection or a filter over the input, except the median
fill, which needs one aggregate job for its statistic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge import presets as P
from churnforge.functions.columns import canonical_text, folded, parse_decimal, strip_ws, yes_no_flag
from churnforge.operators.stats import exact_quantiles


def dedupe(df: DataFrame, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeats.

    ``key_cols`` names the key whose equal rows the table promises to be whole
    copies; the rows are deduplicated on all columns, which is then the same
    thing but plans as a hash aggregate with no buffer (a subset key would need
    ``first()`` buffers and a sort-based aggregate). The partial aggregate
    before the shuffle collapses a hot key's copies on the map side, so a key
    holding a third of the rows costs no single task.
    """
    return df.dropDuplicates()


def clean_churn_columns(df: DataFrame, canonical: Mapping[str, list[str]] = P.CANONICAL_VALUES,
                        collapsed: Sequence[str] = P.COLLAPSED_SERVICES,
                        flags: Sequence[str] = P.YES_NO_FLAGS) -> DataFrame:
    """Type and canonicalise every churn column present in ``df``.

    Text matching a canonical spelling (ignoring case and padding) is written in
    that spelling, anything else becomes null; in ``collapsed`` columns
    "No internet service" and "No phone service" both become "No", even where the
    spellings don't list them; Yes/No flags become 1/0; ``total_charges`` is parsed as a decimal. Other columns pass
    through unchanged.
    """
    out = {}
    for name in df.columns:
        if name in flags:
            out[name] = yes_no_flag(name)
        elif name in canonical:
            c = canonical_text(name, canonical[name])
            if name in collapsed:
                c = F.when(folded(name).isin("no internet service", "no phone service"), F.lit("No")).otherwise(c)
            out[name] = c
        elif name == "total_charges":
            out[name] = parse_decimal(name)
    return df.withColumns(out)


def fill_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact (interpolated) median of each column's non-null values."""
    medians = exact_quantiles(df, cols, [0.5])
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c][0]).cast("double")) for c in cols})


def clean_subscribers(raw: DataFrame, fill_total: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """The cleaned customer table: one row per customer, typed and canonical.

    ``columns`` limits the output to the customer id and those columns; they
    are chosen before deduplication, so the shuffle carries only what the
    caller needs (the id keeps customers apart). The median used for missing
    totals is taken over all cleaned customers, before any filter, so an
    explore view that filters later sees the same fill.
    """
    if columns is not None:
        raw = raw.select(P.ID, *[c for c in columns if c != P.ID])
    order = [c for c in P.CLEAN_COLUMNS if c in raw.columns]
    cleaned = clean_churn_columns(dedupe(raw, [P.ID])).select(*order)
    if fill_total and "total_charges" in cleaned.columns:
        cleaned = fill_median(cleaned, ["total_charges"])
    return cleaned


def filter_rows(df: DataFrame, isin: Mapping[str, Sequence] | None = None,
                between: Mapping[str, tuple] | None = None, equals: Mapping[str, object] | None = None,
                empty: str = "all") -> DataFrame:
    """AND of value lists, inclusive ranges and equalities; nulls fail an active filter.

    An empty value list keeps every row (``empty="all"``) or none (``"none"``).
    The predicates become one ``filter`` that Catalyst pushes to the scan.
    """
    preds: list[Column] = []
    for name, values in (isin or {}).items():
        values = list(values)
        if not values:
            if empty == "none":
                preds.append(F.lit(False))
            continue
        preds.append(F.col(name).isin(values))
    for name, (lo, hi) in (between or {}).items():
        preds.append(F.col(name).between(lo, hi))
    for name, value in (equals or {}).items():
        preds.append(F.col(name) == F.lit(value))
    if not preds:
        return df
    cond = preds[0]
    for p in preds[1:]:
        cond = cond & p
    # A null comparison is null, and filter() keeps only true rows.
    return df.filter(cond)


def recode(df: DataFrame, mappings: Mapping[str, Mapping]) -> DataFrame:
    """Replace listed values per column; all others pass through.

    When the new values are of another type, an unlisted value is read as that type ("1" as 1) and is null only if it can't be.
    """
    out = {}
    for name, mapping in mappings.items():
        if not mapping:
            continue
        expr = F
        for k, v in mapping.items():
            expr = expr.when(F.col(name) == F.lit(k), F.lit(v))
        kinds = {type(v) for v in mapping.values()}
        target = df.schema[name].dataType.simpleString() if all(type(k) is type(v) for k, v in mapping.items()) else (
            {str: "string", bool: "boolean", int: "bigint"}.get(kinds.pop(), "double") if len(kinds) == 1 else "double")
        out[name] = expr.otherwise(F.col(name).try_cast(target)).cast(target)
    return df.withColumns(out)


def add_interaction(df: DataFrame, a: str, b: str, name: str, drop: Sequence[str] = ()) -> DataFrame:
    """Product feature ``a * b`` (tenure times monthly charge) when both columns exist."""
    if a in df.columns and b in df.columns:
        df = df.withColumn(name, F.col(a) * F.col(b))
    return df.drop(*drop) if drop else df


def conform_churn_requests(df: DataFrame, canonical: Mapping[str, list[str]] = P.CANONICAL_VALUES) -> DataFrame:
    """Bring raw scoring requests to the scoring schema.

    Text: the canonical spelling when the stripped text matches one ignoring
    case, else the stripped text. Absent text becomes "No"; an absent
    ``multiple_lines`` becomes "No phone service" when the customer has no
    phone line. Absent numbers become 0. ``total_charges`` is the parsed total,
    else tenure times monthly charge.
    """
    out = {}
    for name, values in canonical.items():
        if name in df.columns and name != P.LABEL:
            out[name] = F.coalesce(canonical_text(name, values, otherwise=strip_ws(name)), F.lit("No"))
    if "multiple_lines" in out and "phone_service" in out:
        out["multiple_lines"] = F.when(
            F.col("multiple_lines").isNull() & (out["phone_service"] == "No"), F.lit("No phone service")
        ).otherwise(out["multiple_lines"])
    for c in ("senior_citizen", "tenure", "monthly_charges"):
        if c in df.columns:
            out[c] = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
    if "total_charges" in df.columns:
        tenure = F.coalesce(F.col("tenure"), F.lit(0)).cast("double")
        monthly = F.coalesce(F.col("monthly_charges"), F.lit(0.0)).cast("double")
        out["total_charges"] = F.coalesce(parse_decimal("total_charges"), tenure * monthly)
    # All expressions read the raw columns, so the rules see absence as sent.
    return df.withColumns(out)


def is_not_held(c: str | Column, not_held: Sequence[str] = P.NOT_HELD) -> Column:
    """True when a service value means the service is not held (null included)."""
    key = folded(c)
    return key.isNull() | key.isin(list(not_held))


def select_roles(df: DataFrame, label: str | None = None, features: Sequence[str] | None = None,
                 drop: Sequence[str] = (), id_cols: Sequence[str] = ()) -> DataFrame:
    """Keep ids, the chosen features and the label.

    Features are the listed columns, or every numeric and text column that is
    not an id, dropped, or the label; the label defaults to the last column.
    """
    label = label or df.columns[-1]
    skip = set(drop) | set(id_cols) | {label}
    if features is None:
        features = [f.name for f in df.schema.fields if f.name not in skip
                    and f.dataType.typeName() in ("long", "integer", "short", "byte", "double", "float",
                                                  "decimal", "string")]
    keep = [c for c in id_cols if c in df.columns] + [c for c in features if c not in drop] + [label]
    return df.select(*keep)


def normalize_categories(df: DataFrame, cols: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    """Strip white space from text columns, then replace whole values by ``mapping``."""
    out = {}
    for c in cols:
        s = strip_ws(F.col(c).cast("string"))
        expr = s
        for old, new in mapping.items():
            expr = F.when(s == F.lit(old), F.lit(new)).otherwise(expr)
        out[c] = expr
    return df.withColumns(out)


def fill_derived(df: DataFrame, col: str, factors: Sequence[str], default: float = 0.0) -> DataFrame:
    """A blank or unparseable number becomes the product of ``factors``, else ``default``."""
    product = None
    for f in factors:
        x = F.col(f).cast("double")
        product = x if product is None else product * x
    return df.withColumn(col, F.coalesce(parse_decimal(F.col(col).cast("string")), product, F.lit(default)))


def conform_schema(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   text_default: str = "No", number_default: float = 0.0) -> DataFrame:
    """Add absent columns: numbers as ``number_default``, text as ``text_default``.

    An absent ``multiple_lines`` is "No phone service" for rows without a phone line.
    """
    out = {}
    for c in numeric:
        if c not in df.columns:
            out[c] = F.lit(number_default).cast("double")
    for c in categorical:
        if c not in df.columns:
            if c == "multiple_lines" and "phone_service" in df.columns:
                no_phone = folded("phone_service") == "no"
                out[c] = F.when(no_phone, F.lit("No phone service")).otherwise(F.lit(text_default))
            else:
                out[c] = F.lit(text_default)
    return df.withColumns(out) if out else df


def align_features(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the named features in that order (absent ones as 0.0), plus ``keep`` columns."""
    cols = [F.col(f"`{n}`").cast("double").alias(n) if n in df.columns else F.lit(0.0).alias(n) for n in names]
    return df.select(*[c for c in keep if c in df.columns], *cols)
