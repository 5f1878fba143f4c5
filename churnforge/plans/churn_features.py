"""Churn model inputs: labelled, split customers and their 27 prepared features.

The split of each customer is the one the past scoring run used
(``churn_scores.split``), so models trained here are comparable with the
stored scores. Preparation is fitted on training customers only.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import presets as P
from churnforge.operators import sampling as SM
from churnforge.functions.columns import binarize_label
from churnforge.operators.clean import align_features, dedupe, normalize_categories, recode, select_roles
from churnforge.operators.features import PreparedTable, TablePreparer, array_to_long
from churnforge.plans.explore import cleaned_subscribers
from churnforge.operators.relational import stack_results
from churnforge.plans.sql_text import CLEAN_CTE, folded_sql, strip_sql
from churnforge.session import materialize
from churnforge.sources.tables import read_table

CHURN_NUMERIC = ["senior_citizen", "tenure", "monthly_charges", "total_charges", "tenure_x_monthly"]
CHURN_BINARY = ["gender", "partner", "dependents", "phone_service", "paperless_billing", "multiple_lines",
                *P.ADDON_SERVICES]
CHURN_CATEGORICAL = ["internet_service", "contract", "payment_method"]
FLAG_TEXT = ["partner", "dependents", "phone_service", "paperless_billing"]


def churn_preparer() -> TablePreparer:
    """The robust churn preparation: 5 scaled numbers, 12 two-level and 10 one-hot indicators."""
    return TablePreparer(numeric=CHURN_NUMERIC, binary=CHURN_BINARY, categorical=CHURN_CATEGORICAL,
                         scaling="robust", outputCol="features_arr")


def model_frame(cleaned: DataFrame) -> DataFrame:
    """Cleaned customers in the preparer's input form: flags as Yes/No text, the interaction added."""
    text = {c: F.when(F.col(c) == 1, F.lit("Yes")).when(F.col(c) == 0, F.lit("No")) for c in FLAG_TEXT}
    return cleaned.withColumns(text).withColumn(
        "tenure_x_monthly", F.col("tenure").cast("double") * F.col("monthly_charges"))


def churn_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned customer (totals unfilled) with its label (nullable) and past-run split (nullable)."""
    cleaned = cleaned_subscribers(spark, base_dir, fill_total=False)
    splits = dedupe(read_table(spark, base_dir, "churn_scores").select(P.ID, "split"), [P.ID])
    return model_frame(cleaned).join(splits, P.ID, "left").withColumn("label", F.col("churn").cast("double"))


def fit_churn_preparation(customers: DataFrame) -> PreparedTable:
    return churn_preparer().fit(customers.where(F.col("split") == "train"))


def prepared_customers(spark: SparkSession, base_dir: str) -> tuple[DataFrame, PreparedTable]:
    """(customer_id, split, label, features) for every customer, and the fitted preparer.

    The cleaned customers are written once, as fitting reads them several times.
    """
    customers = churn_customers(spark, base_dir).transform(materialize)
    prep = fit_churn_preparation(customers)
    out = prep.transform(customers).select(P.ID, "split", "label", "features_arr")
    return out.withColumn("features", array_to_vector("features_arr")), prep


def prepare_churn_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 27 prepared features of every customer, fitted on training customers, in long form."""
    df, prep = prepared_customers(spark, base_dir)
    return array_to_long(df, [P.ID], "features_arr", prep.feature_names())


def _prep_sql() -> str:
    flags = ", ".join(f"CASE {c} WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END AS {c}" for c in FLAG_TEXT)
    med = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in CHURN_NUMERIC)
    filled = ", ".join(f"coalesce(c.{c}, m.{c}) AS {c}" for c in CHURN_NUMERIC)
    quart = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3"
                      for c in CHURN_NUMERIC)
    numeric = "\nUNION ALL ".join(
        f"SELECT customer_id, '{c}' AS feature, (coalesce(c.{c}, m.{c}) - m.{c}) / "
        f"CASE WHEN q.{c}_q3 - q.{c}_q1 = 0 THEN 1 ELSE q.{c}_q3 - q.{c}_q1 END AS value FROM c, m, q"
        for c in CHURN_NUMERIC)
    lv = "\nUNION ALL ".join(f"SELECT '{c}' AS col, {c}::VARCHAR AS level FROM train WHERE {c} IS NOT NULL"
                             for c in CHURN_BINARY + CHURN_CATEGORICAL)
    cat_vals = ", ".join(f"'{c}', {c}::VARCHAR" for c in CHURN_BINARY + CHURN_CATEGORICAL)
    return f"""WITH {CLEAN_CTE},
c AS (SELECT u.* REPLACE ({flags}), u.tenure::DOUBLE * u.monthly_charges AS tenure_x_monthly, s.split
      FROM clean_unfilled u LEFT JOIN (SELECT DISTINCT customer_id, split FROM churn_scores) s USING (customer_id)),
train AS (SELECT * FROM c WHERE split = 'train'),
m AS (SELECT {med} FROM train),
q AS (SELECT {quart} FROM (SELECT {filled} FROM train c, m)),
levels AS (SELECT DISTINCT col, level FROM ({lv})),
enc AS (SELECT col, CASE WHEN col IN ({', '.join(repr(x) for x in CHURN_BINARY)})
                         THEN max(level) END AS only_level FROM levels GROUP BY col),
feats AS (SELECT l.col, l.level FROM levels l JOIN enc e USING (col)
          WHERE e.only_level IS NULL OR l.level = e.only_level),
cv AS (SELECT customer_id, col AS key, val AS value
       FROM (SELECT customer_id, {', '.join(f'{x}::VARCHAR AS {x}' for x in CHURN_BINARY + CHURN_CATEGORICAL)} FROM c)
       UNPIVOT INCLUDE NULLS (val FOR col IN ({', '.join(CHURN_BINARY + CHURN_CATEGORICAL)})))
{numeric}
UNION ALL
SELECT c.customer_id, f.col || '=' || f.level AS feature,
       CASE WHEN cv.value = f.level THEN 1.0 ELSE 0.0 END AS value
FROM c CROSS JOIN feats f LEFT JOIN cv ON cv.customer_id = c.customer_id AND cv.key = f.col"""


PREPARE_CHURN_FEATURES_SQL = _prep_sql()


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled customers assigned 60/20/20 to train, validation and test, churn shares kept."""
    cleaned = cleaned_subscribers(spark, base_dir, fill_total=False)
    lab = cleaned.where(F.col("churn").isin(0, 1)).select(P.ID, "churn")
    out = SM.split_rows(lab, P.ID, [0.2, 0.25], ["train", "test", "validation"], stratify="churn", seed=42)
    return out.select(P.ID, "split", "churn")


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled customers assigned to five shuffled folds keeping churn shares."""
    cleaned = cleaned_subscribers(spark, base_dir, fill_total=False)
    lab = cleaned.where(F.col("churn").isin(0, 1)).select(P.ID, "churn")
    return SM.stratified_folds(lab, P.ID, "churn", 5, seed=42).select(P.ID, "fold", "churn")


def sample_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """1,000 distinct subscribers drawn without replacement, reproducibly, columns as stored."""
    subs = dedupe(read_table(spark, base_dir, "subscribers").select(P.ID, "contract", "tenure", "monthly_charges",
                                                                     "churn"), [P.ID])
    return SM.sample_rows(subs, P.ID, 1000, seed=42)


# Spellings of yes and no in raw tables; a service without its line isn't held.
SERVICE_SPELLINGS = {"yes": "Yes", "YES": "Yes", "no": "No", "NO": "No", "No internet service": "No", "No phone service": "No"}
HELD_COLUMNS = ["partner", "dependents", "phone_service", "paperless_billing", *P.COLLAPSED_SERVICES]
COMPARED_FEATURES = ["senior_citizen", "tenure", "monthly_charges", *HELD_COLUMNS]


def stack_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers and score requests as one table of numbers with equal columns, to compare training with serving.

    One row for each distinct subscriber and request: its ``source``, ``row_id``, ``label`` (null for requests) and the
    features. A value that is neither yes, no nor a number is null.
    """
    subscribers = dedupe(read_table(spark, base_dir, "subscribers"), [P.ID])
    subscribers = select_roles(subscribers, label=P.LABEL, features=COMPARED_FEATURES, id_cols=[P.ID])
    requests = dedupe(read_table(spark, base_dir, "score_requests").select("request_id", *COMPARED_FEATURES), ["request_id"])
    sources = {"subscribers": subscribers.withColumns({"row_id": F.col(P.ID), "label": binarize_label(P.LABEL)}),
               "score_requests": requests.withColumns({"row_id": F.col("request_id").cast("string"), "label": F.lit(None).cast("bigint")})}

    def numbers(rows: DataFrame) -> DataFrame:
        spelled = normalize_categories(rows, HELD_COLUMNS, SERVICE_SPELLINGS)
        coded = recode(spelled, {c: {"Yes": 1, "No": 0} for c in HELD_COLUMNS})
        return align_features(coded, COMPARED_FEATURES, keep=["row_id", "label"])

    stacked = stack_results({name: numbers(rows) for name, rows in sources.items()}, "source")
    return stacked.select("source", "row_id", "label", *COMPARED_FEATURES)


def _stacked_sql() -> str:
    held = lambda c: (f"CASE WHEN {strip_sql(c)} IN ('Yes', 'yes', 'YES') THEN 1 WHEN {strip_sql(c)} IN ('No', 'no', 'NO', "
                      f"'No internet service', 'No phone service') THEN 0 ELSE TRY_CAST({strip_sql(c)} AS BIGINT) END")
    features = ", ".join(f"({held(c) if c in HELD_COLUMNS else c})::DOUBLE AS {c}" for c in COMPARED_FEATURES)
    return f"""SELECT 'subscribers' AS source, customer_id AS row_id,
       (CASE WHEN {folded_sql('churn')} IN ('yes', '1', 'true') THEN 1 ELSE 0 END)::BIGINT AS label, {features}
FROM (SELECT DISTINCT * FROM subscribers)
UNION ALL
SELECT 'score_requests', request_id::VARCHAR, NULL::BIGINT, {features}
FROM (SELECT DISTINCT * FROM score_requests)"""


STACK_MODEL_INPUTS_SQL = _stacked_sql()
