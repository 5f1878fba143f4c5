"""DuckDB SQL fragments for the churn tables.

The jobs are checked against plain SQL over the same Parquet tables; these
fragments spell out the cleaning rules once so each query's SQL statement
reads ``clean`` (or ``clean_unfilled``) like the Spark job reads the cleaned
DataFrame.
"""

from churnforge import presets as P


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def folded_sql(col: str) -> str:
    return f"lower({strip_sql(col)})"


def canonical_sql(col: str, values: list[str], otherwise: str = "NULL") -> str:
    arms = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"(CASE {folded_sql(col)} {arms} ELSE {otherwise} END)"


def decimal_sql(col: str) -> str:
    s = strip_sql(col)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
            f"THEN TRY_CAST({s} AS DOUBLE) END)")


def flag_sql(col: str) -> str:
    return f"(CASE {folded_sql(col)} WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::BIGINT"


def clean_select_sql(columns: list[str] = P.CLEAN_COLUMNS) -> str:
    parts = []
    for name in columns:
        if name in P.YES_NO_FLAGS:
            expr = flag_sql(name)
        elif name in P.CANONICAL_VALUES:
            expr = canonical_sql(name, P.CANONICAL_VALUES[name])
            if name in P.COLLAPSED_SERVICES:
                expr = f"(CASE WHEN {folded_sql(name)} IN ('no internet service', 'no phone service') THEN 'No' ELSE {expr} END)"
        elif name == "total_charges":
            expr = decimal_sql(name)
        else:
            expr = name
        parts.append(f"{expr} AS {name}")
    return ",\n    ".join(parts)


# Cleaned subscribers before and after the median fill of total_charges.
CLEAN_CTE = f"""
clean_unfilled AS (
  SELECT
    {clean_select_sql()}
  FROM (SELECT DISTINCT * FROM subscribers)
),
clean AS (
  SELECT * REPLACE (coalesce(total_charges,
      (SELECT quantile_cont(total_charges, 0.5) FROM clean_unfilled)) AS total_charges)
  FROM clean_unfilled
)"""

# Scored rows: distinct valid scores joined to a yes/no churn label.
SCORED_CTE = f"""
labels AS (
  SELECT DISTINCT customer_id, CASE {folded_sql('churn')} WHEN 'yes' THEN 1 ELSE 0 END AS label
  FROM subscribers WHERE {folded_sql('churn')} IN ('yes', 'no')
),
scored AS (
  SELECT s.model_id, s.customer_id, s.split, s.score, l.label
  FROM (SELECT DISTINCT * FROM churn_scores) s JOIN labels l USING (customer_id)
  WHERE s.score IS NOT NULL AND NOT isnan(s.score)
)"""
