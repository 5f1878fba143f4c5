"""Explore jobs over the subscriber table: cleaning, profiles, segments, charts as tables.

Each job takes ``(spark, base_dir)``, reads the tables it needs from
``base_dir`` and returns a DataFrame. The ``*_SQL`` constants state the same
result in DuckDB SQL over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import presets as P
from churnforge.functions.columns import folded, parse_decimal
from churnforge.operators import clean as C
from churnforge.operators import stats as S
from churnforge.plans.sql_text import CLEAN_CTE, decimal_sql
from churnforge.session import new_output_dir
from churnforge.sources.tables import read_table, write_table

SEGMENT_DIMENSIONS = ["contract", "internet_service", "payment_method", "tech_support", "senior_citizen"]
CROSSTAB_DIMENSIONS = ["contract", "internet_service", "payment_method", "tech_support", "gender"]
SHARE_DIMENSIONS = ["contract", "internet_service", "payment_method"]
FLAGS = ["senior_citizen", "partner", "dependents", "phone_service", "paperless_billing", "churn"]
RAW_TEXT_COLUMNS = ["gender", "partner", "dependents", "phone_service", "multiple_lines", "internet_service",
                    "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
                    "streaming_movies", "contract", "paperless_billing", "payment_method", "churn"]
CORRELATION_COLUMNS = ["senior_citizen", "tenure", "monthly_charges", "total_charges", "churn"]
TARGET_CORRELATION_COLUMNS = ["senior_citizen", "partner", "dependents", "tenure", "phone_service",
                              "paperless_billing", "monthly_charges", "total_charges"]
MEASURES = {"mean_tenure": "tenure", "mean_monthly": "monthly_charges", "mean_total": "total_charges"}


def cleaned_subscribers(spark: SparkSession, base_dir: str, fill_total: bool = True,
                        columns: list[str] | None = None) -> DataFrame:
    """Subscribers read with the declared schema and cleaned (only ``columns`` and the id, if given)."""
    return C.clean_subscribers(read_table(spark, base_dir, "subscribers", declared=True), fill_total=fill_total,
                               columns=columns)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("churn").isin(0, 1))


# --- cleaning -----------------------------------------------------------------

def load_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read raw subscribers with a declared schema, clean them, write and return the cleaned table."""
    out = new_output_dir(spark, "cleaned_subscribers")
    write_table(cleaned_subscribers(spark, base_dir), out)
    return spark.read.parquet(out)


LOAD_SUBSCRIBERS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"


def filter_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The explore view's filter: contract and internet lists, tenure and charge ranges."""
    df = C.filter_rows(
        cleaned_subscribers(spark, base_dir,
                            columns=["contract", "internet_service", "tenure", "monthly_charges", "churn"]),
        isin={"contract": ["Month-to-month", "One year"], "internet_service": ["Fiber optic", "DSL"]},
        between={"tenure": (1, 24), "monthly_charges": (50.0, 100.0)})
    return df.select("customer_id", "contract", "internet_service", "tenure", "monthly_charges", "churn")


FILTER_SUBSCRIBERS_SQL = f"""WITH {CLEAN_CTE}
SELECT customer_id, contract, internet_service, tenure, monthly_charges, churn FROM clean
WHERE contract IN ('Month-to-month', 'One year') AND internet_service IN ('Fiber optic', 'DSL')
  AND tenure BETWEEN 1 AND 24 AND monthly_charges BETWEEN 50 AND 100"""


# --- profiles -----------------------------------------------------------------

def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, non-null and null count of every raw subscriber column."""
    return S.profile_columns(read_table(spark, base_dir, "subscribers"))


PROFILE_COLUMNS_SQL = """
SELECT column_name, data_type, (SELECT count(*) FROM subscribers) AS rows, non_null,
       (SELECT count(*) FROM subscribers) - non_null AS nulls
FROM (UNPIVOT (SELECT count(customer_id) AS customer_id, count(gender) AS gender,
    count(senior_citizen) AS senior_citizen, count(partner) AS partner, count(dependents) AS dependents,
    count(tenure) AS tenure, count(phone_service) AS phone_service, count(multiple_lines) AS multiple_lines,
    count(internet_service) AS internet_service, count(online_security) AS online_security,
    count(online_backup) AS online_backup, count(device_protection) AS device_protection,
    count(tech_support) AS tech_support, count(streaming_tv) AS streaming_tv,
    count(streaming_movies) AS streaming_movies, count(contract) AS contract,
    count(paperless_billing) AS paperless_billing, count(payment_method) AS payment_method,
    count(monthly_charges) AS monthly_charges, count(total_charges) AS total_charges, count(churn) AS churn
  FROM subscribers) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
JOIN (SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
             WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS data_type
      FROM (DESCRIBE SELECT * FROM subscribers)) USING (column_name)"""


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the numeric columns of distinct rows."""
    raw = C.dedupe(read_table(spark, base_dir, "subscribers", declared=True).select(
        P.ID, "senior_citizen", "tenure", "monthly_charges", "total_charges"), [P.ID])
    typed = raw.select("senior_citizen", "tenure", "monthly_charges",
                       parse_decimal("total_charges").alias("total_charges"))
    return S.describe_numeric(typed, P.NUMERIC)


DESCRIBE_NUMERIC_SQL = f"""
WITH d AS (SELECT senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure, monthly_charges,
                  {decimal_sql('total_charges')} AS total_charges FROM (SELECT DISTINCT * FROM subscribers)),
l AS (UNPIVOT d ON senior_citizen, tenure, monthly_charges, total_charges INTO NAME column_name VALUE v)
SELECT column_name, count(v) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM l GROUP BY column_name"""


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text profile: non-null count, distinct values, most frequent value and its count."""
    return S.describe_categorical(read_table(spark, base_dir, "subscribers"), RAW_TEXT_COLUMNS)


_RAW_TEXT_LIST = ", ".join(RAW_TEXT_COLUMNS)

DESCRIBE_CATEGORICAL_SQL = f"""
WITH l AS (UNPIVOT (SELECT {_RAW_TEXT_LIST} FROM subscribers) ON {_RAW_TEXT_LIST}
           INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS rows FROM l GROUP BY ALL)
SELECT column_name, sum(rows)::BIGINT AS count, count(*) AS distinct,
       arg_min(value, (-rows, value)) AS top, max(rows) AS freq
FROM c GROUP BY column_name"""


def binary_flag_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals, ones, zeros and their percentages for the cleaned 0/1 flags."""
    return S.binary_summary(cleaned_subscribers(spark, base_dir, columns=FLAGS), FLAGS)


BINARY_FLAG_SUMMARY_SQL = f"""WITH {CLEAN_CTE},
l AS (UNPIVOT (SELECT {', '.join(FLAGS)} FROM clean) ON {', '.join(FLAGS)} INTO NAME flag VALUE v),
f AS (SELECT flag FROM (VALUES {', '.join(f"('{f}')" for f in FLAGS)}) t(flag)),
a AS (SELECT flag, count(v) AS total, count(*) FILTER (WHERE v = 1) AS ones,
             count(*) FILTER (WHERE v = 0) AS zeros FROM l GROUP BY flag)
SELECT flag, coalesce(total, 0) AS total, coalesce(ones, 0) AS ones, coalesce(zeros, 0) AS zeros,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(100.0 * ones / total * 100, 0) / 100 END AS pct_ones,
  CASE WHEN coalesce(total, 0) = 0 THEN 0.0 ELSE round_even(100.0 * zeros / total * 100, 0) / 100 END AS pct_zeros
FROM f LEFT JOIN a USING (flag)"""


def text_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every raw value of every text column, nulls included."""
    return S.value_counts(read_table(spark, base_dir, "subscribers"), RAW_TEXT_COLUMNS)


TEXT_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS rows
FROM (SELECT {_RAW_TEXT_LIST} FROM subscribers)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_RAW_TEXT_LIST}))
GROUP BY ALL"""


def duplicate_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each complete record occurs, among records without nulls."""
    return S.row_counts(read_table(spark, base_dir, "subscribers"), P.ID)


DUPLICATE_ROW_COUNTS_SQL = """
SELECT customer_id, count(*) AS copies FROM subscribers
WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn class counts and shares overall and within each split of the scoring run."""
    subs = C.dedupe(read_table(spark, base_dir, "subscribers").select(P.ID, "churn"), [P.ID])
    lab = subs.where(folded("churn").isin("yes", "no")).select(
        P.ID, (folded("churn") == "yes").cast("bigint").alias("churn"))
    splits = read_table(spark, base_dir, "churn_scores").select(P.ID, "split").dropDuplicates([P.ID])
    joined = lab.join(splits, P.ID, "left")
    # One aggregate with two grouping sets: per split, and over everyone.
    counts = joined.groupingSets([["split", "churn"], ["churn"]], "split", "churn").agg(
        F.count(F.lit(1)).alias("customers"), F.grouping_id().alias("gid"))
    counts = counts.where((F.col("gid") != 0) | F.col("split").isNotNull()).select(
        F.when(F.col("gid") == 0, F.col("split")).otherwise(F.lit("all")).alias("split"), "churn", "customers")
    return S.class_shares(counts, ["split"])


CLASS_BALANCE_SQL = """
WITH lab AS (SELECT DISTINCT customer_id,
               CASE lower(regexp_replace(churn, '^\\s+|\\s+$', '', 'g')) WHEN 'yes' THEN 1 ELSE 0 END AS churn
             FROM subscribers WHERE lower(regexp_replace(churn, '^\\s+|\\s+$', '', 'g')) IN ('yes', 'no')),
sp AS (SELECT DISTINCT customer_id, split FROM churn_scores),
j AS (SELECT lab.churn, sp.split FROM lab LEFT JOIN sp USING (customer_id)),
c AS (SELECT split, churn, count(*) AS customers FROM j WHERE split IS NOT NULL GROUP BY ALL
      UNION ALL SELECT 'all', churn, count(*) FROM j GROUP BY churn)
SELECT split, churn::BIGINT AS churn, customers, customers / sum(customers) OVER (PARTITION BY split) AS share FROM c"""


def column_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct values of the cleaned categorical columns and the range of the numeric ones."""
    return S.column_domains(cleaned_subscribers(spark, base_dir, columns=P.CATEGORICAL + P.NUMERIC), P.CATEGORICAL,
                            P.NUMERIC)


COLUMN_DOMAINS_SQL = f"""WITH {CLEAN_CTE}
SELECT column_name, list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS domain,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value
FROM (SELECT {', '.join(P.CATEGORICAL)} FROM clean)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(P.CATEGORICAL)})) GROUP BY column_name
UNION ALL
SELECT column_name, NULL, min(v), max(v)
FROM (SELECT senior_citizen::DOUBLE AS senior_citizen, tenure::DOUBLE AS tenure,
      monthly_charges, total_charges FROM clean)
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (senior_citizen, tenure, monthly_charges, total_charges))
  GROUP BY column_name"""


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, churn rate in percent and mean tenure and charges of the cleaned base."""
    df = cleaned_subscribers(spark, base_dir, columns=["churn", *MEASURES.values()])
    return df.agg(F.count(F.lit(1)).alias("customers"), (F.lit(100.0) * F.avg("churn")).alias("churn_rate_pct"),
                  F.avg("tenure").alias("mean_tenure"), F.avg("monthly_charges").alias("mean_monthly"),
                  F.avg("total_charges").alias("mean_total"))


HEADLINE_KPIS_SQL = f"""WITH {CLEAN_CTE}
SELECT count(*) AS customers, 100.0 * avg(churn) AS churn_rate_pct, avg(tenure) AS mean_tenure,
       avg(monthly_charges) AS mean_monthly, avg(total_charges) AS mean_total FROM clean"""


# --- segments -----------------------------------------------------------------

def segment_churn_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, churn rate and mean tenure and charges per value of each segment dimension."""
    df = cleaned_subscribers(spark, base_dir, columns=SEGMENT_DIMENSIONS + ["churn", *MEASURES.values()])
    return S.segment_kpis(df, SEGMENT_DIMENSIONS, "churn", MEASURES)


def _segment_sql() -> str:
    arms = []
    for d in SEGMENT_DIMENSIONS:
        arms.append(f"""SELECT '{d}' AS dimension, {d}::VARCHAR AS segment, count(*) AS customers,
    round_even(100.0 * avg(churn) * 100, 0) / 100 AS churn_rate_pct,
    round_even(avg(tenure) * 100, 0) / 100 AS mean_tenure,
    round_even(avg(monthly_charges) * 100, 0) / 100 AS mean_monthly,
    round_even(avg(total_charges) * 100, 0) / 100 AS mean_total
  FROM clean GROUP BY {d}""")
    return "\nUNION ALL\n".join(arms)


SEGMENT_CHURN_KPIS_SQL = f"""WITH {CLEAN_CTE}
{_segment_sql()}"""


def churn_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per category and churn class for the main dimensions."""
    return S.crosstab_counts(cleaned_subscribers(spark, base_dir, columns=CROSSTAB_DIMENSIONS + ["churn"]),
                             CROSSTAB_DIMENSIONS, "churn")


CHURN_CROSSTAB_SQL = f"""WITH {CLEAN_CTE}
SELECT dimension, value, churn, count(*) AS customers
FROM (UNPIVOT (SELECT churn, {', '.join(CROSSTAB_DIMENSIONS)} FROM clean) ON {', '.join(CROSSTAB_DIMENSIONS)}
      INTO NAME dimension VALUE value)
WHERE churn IS NOT NULL GROUP BY ALL"""


def churn_share_within_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churned and retained customers inside each segment."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=SHARE_DIMENSIONS + ["churn"]))
    return S.share_within_group(df, SHARE_DIMENSIONS, "churn").select(
        "dimension", "value", "churn", "customers", "share")


CHURN_SHARE_WITHIN_SEGMENT_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT dimension, value, churn, count(*) AS customers
      FROM (SELECT churn, {', '.join(SHARE_DIMENSIONS)} FROM clean WHERE churn IN (0, 1))
        UNPIVOT INCLUDE NULLS (value FOR dimension IN ({', '.join(SHARE_DIMENSIONS)})) GROUP BY ALL)
SELECT dimension, value, churn, customers,
       customers / sum(customers) OVER (PARTITION BY dimension, value) AS share FROM c"""


def top_churn_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value with the highest churn rate in each categorical dimension."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=P.CATEGORICAL + ["churn"]))
    return S.top_segment(df, P.CATEGORICAL, "churn")


TOP_CHURN_SEGMENTS_SQL = f"""WITH {CLEAN_CTE},
r AS (SELECT dimension, value, count(*) AS customers, avg(churn) AS churn_rate
      FROM (UNPIVOT (SELECT churn, {', '.join(P.CATEGORICAL)} FROM clean WHERE churn IN (0, 1))
            ON {', '.join(P.CATEGORICAL)} INTO NAME dimension VALUE value) GROUP BY ALL)
SELECT dimension, value, customers, churn_rate FROM r
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY churn_rate DESC, value) = 1"""


def mean_by_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean tenure, monthly and total charge of churned against retained customers."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=["churn", *MEASURES.values()]))
    return S.mean_by_label(df, "churn", MEASURES)


MEAN_BY_CHURN_SQL = f"""WITH {CLEAN_CTE}
SELECT churn, count(*) AS customers, avg(tenure) AS mean_tenure, avg(monthly_charges) AS mean_monthly,
       avg(total_charges) AS mean_total FROM clean WHERE churn IN (0, 1) GROUP BY churn"""


# --- distributions ------------------------------------------------------------

def equal_width_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of tenure, monthly and total charges, empty bins included."""
    cols = ["tenure", "monthly_charges", "total_charges"]
    return S.histogram(cleaned_subscribers(spark, base_dir, columns=cols), cols, 30)


EQUAL_WIDTH_HISTOGRAMS_SQL = f"""WITH {CLEAN_CTE},
l AS (UNPIVOT (SELECT tenure::DOUBLE AS tenure, monthly_charges, total_charges FROM clean)
      ON tenure, monthly_charges, total_charges INTO NAME column_name VALUE v),
r0 AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM l GROUP BY column_name),
r AS (SELECT column_name, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
             CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r0),
b0 AS (SELECT l.column_name, v, lo, (hi - lo) / 30.0 AS w,
         least(greatest(floor((v - lo) / ((hi - lo) / 30.0)) + 1, 1), 30)::INTEGER AS bin
       FROM l JOIN r USING (column_name)),
b AS (SELECT column_name, bin - (v < lo + (bin - 1) * w)::INTEGER + (v >= lo + bin * w AND bin < 30)::INTEGER AS bin FROM b0),
c AS (SELECT column_name, bin, count(*) AS count FROM b GROUP BY ALL),
g AS (SELECT column_name, lo, hi, range::INTEGER AS bin FROM r, range(1, 31))
SELECT g.column_name, g.bin, lo + (g.bin - 1) * ((hi - lo) / 30.0) AS lower, lo + g.bin * ((hi - lo) / 30.0) AS upper,
       coalesce(count, 0) AS count
FROM g LEFT JOIN c USING (column_name, bin)"""


def rounded_step_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure and monthly charge histograms on round bin edges, at most thirty bins."""
    cols = ["tenure", "monthly_charges"]
    return S.nice_histogram(cleaned_subscribers(spark, base_dir, columns=cols, fill_total=False), cols, 30)


ROUNDED_STEP_HISTOGRAMS_SQL = f"""WITH {CLEAN_CTE},
v AS (SELECT column_name, v FROM (SELECT tenure::DOUBLE AS tenure, monthly_charges FROM clean)
      UNPIVOT (v FOR column_name IN (tenure, monthly_charges))),
r AS (SELECT column_name, min(v) AS lo, max(v) AS hi FROM v GROUP BY column_name),
s AS (SELECT CASE WHEN k >= 0 THEN m * pow(10, k) ELSE m / pow(10, -k) END AS step
      FROM (VALUES (1.0), (2.0), (5.0)) a(m), (SELECT range AS k FROM range(-12, 20)) b),
st AS (SELECT column_name, CASE WHEN lo = hi THEN 1.0
         ELSE min(step) FILTER (WHERE ceil(hi / step) - floor(lo / step) <= 30) END AS step
       FROM r, s GROUP BY column_name, lo, hi)
SELECT column_name, floor(v / step) * step AS start, step, count(*) AS count
FROM v JOIN st USING (column_name) GROUP BY ALL"""


def box_plot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of tenure and monthly charges per churn class."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=["tenure", "monthly_charges", "churn"]))
    return S.box_stats(df, ["tenure", "monthly_charges"], "churn")


BOX_PLOT_STATS_SQL = f"""WITH {CLEAN_CTE},
l AS (UNPIVOT (SELECT churn, tenure::DOUBLE AS tenure, monthly_charges FROM clean WHERE churn IN (0, 1))
      ON tenure, monthly_charges INTO NAME column_name VALUE v),
q AS (SELECT column_name, churn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT column_name, churn, count(*) AS n, q1, median, q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM l JOIN q USING (column_name, churn) GROUP BY column_name, churn, q1, median, q3"""


def churn_density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of monthly charges per churn class on a 200-point grid."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=["monthly_charges", "churn"]))
    return S.kde(df, "monthly_charges", "churn", 200)


CHURN_DENSITY_CURVES_SQL = f"""WITH {CLEAN_CTE},
v AS (SELECT churn, monthly_charges AS v FROM clean WHERE churn IN (0, 1) AND monthly_charges IS NOT NULL),
p AS (SELECT churn, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY churn HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT churn, n, h, range::INTEGER AS point,
             (lo - 3 * h) + range * (((hi + 3 * h) - (lo - 3 * h)) / 199.0) AS x FROM p, range(0, 200))
SELECT g.churn, point, x, sum(exp(-((x - v.v) / h) * ((x - v.v) / h) / 2.0) / (h * sqrt(2 * pi()))) / n AS density
FROM g JOIN v USING (churn) GROUP BY g.churn, point, x, n"""


def charge_tenure_density_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per churn class on a 20 x 20 grid of tenure and monthly charge."""
    df = labelled(cleaned_subscribers(spark, base_dir, columns=["tenure", "monthly_charges", "churn"]))
    return S.scatter_density(df, "tenure", "monthly_charges", "churn", 20, "tenure_bin", "charge_bin")


CHARGE_TENURE_DENSITY_GRID_SQL = f"""WITH {CLEAN_CTE},
v AS (SELECT churn, tenure::DOUBLE AS t, monthly_charges AS m FROM clean
      WHERE churn IN (0, 1) AND tenure IS NOT NULL AND monthly_charges IS NOT NULL),
r AS (SELECT min(t) AS tlo, max(t) AS thi, min(m) AS mlo, max(m) AS mhi FROM v)
SELECT churn,
  (CASE WHEN tlo = thi THEN 1 ELSE least(floor((t - tlo) / ((thi - tlo) / 20)) + 1, 20) END)::INTEGER AS tenure_bin,
  (CASE WHEN mlo = mhi THEN 1 ELSE least(floor((m - mlo) / ((mhi - mlo) / 20)) + 1, 20) END)::INTEGER AS charge_bin,
  count(*) AS customers
FROM v, r GROUP BY ALL"""


def numeric_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of cleaned numeric columns, long form."""
    df = cleaned_subscribers(spark, base_dir, columns=CORRELATION_COLUMNS)
    return S.correlation_matrix(df, CORRELATION_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN "
            f"greatest(least(regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 1), -1) END")


NUMERIC_CORRELATION_MATRIX_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in CORRELATION_COLUMNS)} FROM clean)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS corr FROM d"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)


def churn_target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signed correlation of each numeric and flag column with churn, strongest positive first."""
    df = cleaned_subscribers(spark, base_dir, columns=TARGET_CORRELATION_COLUMNS + ["churn"])
    return S.target_correlation(df, TARGET_CORRELATION_COLUMNS, "churn")


CHURN_TARGET_CORRELATION_SQL = f"""WITH {CLEAN_CTE},
d AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in TARGET_CORRELATION_COLUMNS)}, churn::DOUBLE AS churn FROM clean),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_name, {_corr_sql(a, 'churn')} AS corr FROM d" for a in TARGET_CORRELATION_COLUMNS) + """)
SELECT column_name, corr, (row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name))::INTEGER AS rank FROM c"""
