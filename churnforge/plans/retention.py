"""How long customers stay, and whether those who are scored still look like those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge import presets as P
from churnforge.operators.clean import clean_churn_columns, clean_subscribers, dedupe
from churnforge.operators.retention import column_drift, survival_curve
from churnforge.plans.explore import cleaned_subscribers, labelled
from churnforge.plans.sql_text import CLEAN_CTE, clean_select_sql
from churnforge.sources.tables import SUBSCRIBER_ATTRIBUTES, read_table

ATTRIBUTES = [field.name for field in SUBSCRIBER_ATTRIBUTES]
MEASURED = ["tenure", "monthly_charges", "total_charges"]


def tenure_survival_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract, the share of customers still subscribed after each month; current customers count as unfinished."""
    customers = labelled(cleaned_subscribers(spark, base_dir, fill_total=False, columns=["contract", "tenure", "churn"]))
    return survival_curve(customers.where("tenure is not null"), "contract", "tenure", "churn")


TENURE_SURVIVAL_CURVE_SQL = f"""WITH {CLEAN_CTE},
months AS (
  SELECT contract, tenure, count(*) AS leaving, sum(churn)::BIGINT AS churned
  FROM clean WHERE churn IN (0, 1) AND tenure IS NOT NULL GROUP BY ALL
),
risk AS (
  SELECT *, (sum(leaving) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk FROM months
)
SELECT contract, tenure, at_risk, churned,
  product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM risk"""


def request_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the values of each attribute in score requests have drifted from those of the subscribers."""
    subscribers = clean_subscribers(read_table(spark, base_dir, "subscribers", declared=True).select(P.ID, *ATTRIBUTES),
                                    fill_total=False)
    requests = read_table(spark, base_dir, "score_requests", declared=True).select("request_id", *ATTRIBUTES)
    requests = clean_churn_columns(dedupe(requests, ["request_id"]))
    drift = column_drift(subscribers, requests, MEASURED, [c for c in ATTRIBUTES if c not in MEASURED])
    return drift.withColumnsRenamed({"first_nulls": "subscriber_null_share", "second_nulls": "request_null_share"})


def _drift_sql(column: str) -> str:
    if column in MEASURED:
        distance = (f"(SELECT max(abs(a - b)) FROM (SELECT sum(a) OVER (ORDER BY v) / nullif(sum(a) OVER (), 0) AS a, "
                    f"sum(b) OVER (ORDER BY v) / nullif(sum(b) OVER (), 0) AS b FROM {column}_counts))")
    else:
        distance = (f"(SELECT sum(abs(a / nullif((SELECT sum(a) FROM {column}_counts), 0) - "
                    f"b / nullif((SELECT sum(b) FROM {column}_counts), 0))) / 2 FROM {column}_counts)")
    return (f"SELECT '{column}' AS column_name, (SELECT avg(({column} IS NULL)::INTEGER) FROM known) AS subscriber_null_share, "
            f"(SELECT avg(({column} IS NULL)::INTEGER) FROM asked) AS request_null_share, {distance} AS distance")


_COUNTS_SQL = ",\n".join(
    f"{c}_counts AS (SELECT v, sum(a) AS a, sum(b) AS b FROM (SELECT {c} AS v, 1 AS a, 0 AS b FROM known "
    f"UNION ALL SELECT {c}, 0, 1 FROM asked) WHERE v IS NOT NULL GROUP BY v)" for c in ATTRIBUTES)

REQUEST_FEATURE_DRIFT_SQL = f"""WITH known AS MATERIALIZED (SELECT {clean_select_sql(ATTRIBUTES)} FROM (SELECT DISTINCT * FROM subscribers)),
asked AS MATERIALIZED (SELECT {clean_select_sql(ATTRIBUTES)} FROM (SELECT DISTINCT * FROM score_requests)),
{_COUNTS_SQL}
{" UNION ALL ".join(map(_drift_sql, ATTRIBUTES))}"""
