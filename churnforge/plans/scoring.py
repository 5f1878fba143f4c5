"""Scoring and business-impact jobs: tiers, revenue at risk, offers, scorecard scoring, ensembles.

The fixed linear scorecard (model 6 of ``churn_models``, coefficients in
``model_weights``) scores raw subscriber or request rows directly; the other
jobs work from the past batch scores in ``churn_scores``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge import presets as P
from churnforge.functions.columns import canonical_text
from churnforge.operators import business as B
from churnforge.operators.clean import conform_churn_requests, dedupe
from churnforge.operators.relational import bucketed_row_number, top_k
from churnforge.plans.evaluation import distinct_scores, models
from churnforge.plans.sql_text import canonical_sql, decimal_sql, folded_sql, strip_sql
from churnforge.session import new_output_dir
from churnforge.sources.tables import read_table, write_csv, write_table

SCORECARD_MODEL_ID = 6


def model_ids(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, int]:
    """Registry ids of the named models (the registry holds one row per model)."""
    rows = models(spark, base_dir).where(F.col("model_name").isin(names)).select("model_name", "model_id").collect()
    return {r["model_name"]: r["model_id"] for r in rows}


# --- tiers and business impact from batch scores ------------------------------------

def risk_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """High, medium or low tier with its action for every scored customer of every model."""
    s = distinct_scores(spark, base_dir)
    tier = B.risk_tier(F.col("score"))
    return s.select("model_id", P.ID, "score", tier.alias("tier"), B.tier_action(tier).alias("action"))


RISK_TIERS_SQL = """
SELECT model_id, customer_id, score,
  CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS tier,
  CASE WHEN score >= 0.7 THEN 'retention_offer' WHEN score >= 0.4 THEN 'engagement_campaign'
       ELSE 'maintain_service' END AS action
FROM (SELECT DISTINCT * FROM churn_scores) WHERE score IS NOT NULL AND NOT isnan(score)"""


def scores_with_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    subs = dedupe(read_table(spark, base_dir, "subscribers").select(P.ID, "tenure", "monthly_charges"), [P.ID])
    return distinct_scores(spark, base_dir).select("model_id", P.ID, "score").join(subs, P.ID)


def revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: customers at risk (score > 0.5), revenue at risk and savings of a 20% retention effect."""
    return B.revenue_at_risk(scores_with_customers(spark, base_dir), ["model_id"], "score", "monthly_charges")


_JOINED_SQL = """WITH j AS (
  SELECT s.model_id, s.score, u.tenure, u.monthly_charges
  FROM (SELECT DISTINCT * FROM churn_scores) s JOIN (SELECT DISTINCT * FROM subscribers) u USING (customer_id)
  WHERE s.score IS NOT NULL AND NOT isnan(s.score))"""

REVENUE_AT_RISK_SQL = f"""{_JOINED_SQL}
SELECT model_id, count(*) AS customers, count(*) FILTER (WHERE score > 0.5) AS at_risk,
  100.0 * count(*) FILTER (WHERE score > 0.5) / count(*) AS pct_at_risk, avg(monthly_charges) AS mean_charge,
  count(*) FILTER (WHERE score > 0.5) * avg(monthly_charges) AS revenue_at_risk,
  0.2 * count(*) FILTER (WHERE score > 0.5) * avg(monthly_charges) AS potential_savings
FROM j GROUP BY model_id"""


def risk_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model, at-risk against safe customers: counts, mean tenure and mean monthly charge."""
    return B.risk_profile(scores_with_customers(spark, base_dir), ["model_id"], "score", "tenure", "monthly_charges")


RISK_PROFILE_SQL = f"""{_JOINED_SQL}
SELECT model_id, CASE WHEN score > 0.5 THEN 'At Risk' ELSE 'Safe' END AS label, count(*) AS customers,
       avg(tenure) AS mean_tenure, avg(monthly_charges) AS mean_monthly
FROM j GROUP BY ALL"""


def positive_class_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every model output as a churn probability (kept, or sigmoid of a margin; null stays null)."""
    s = dedupe(read_table(spark, base_dir, "churn_scores").select("model_id", P.ID, "score"), ["model_id", P.ID])
    return s.select("model_id", P.ID, B.positive_score(F.col("score")).alias("probability"))


POSITIVE_CLASS_SCORE_SQL = """
SELECT model_id, customer_id,
  CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score BETWEEN 0 AND 1 THEN score
       ELSE 1 / (1 + exp(-score)) END AS probability
FROM (SELECT DISTINCT * FROM churn_scores)"""


def approx_score_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of scores per model and split, exact counts.

    ``percentile_approx`` keeps a bounded sketch per group (rank error under
    1/10000 of the group), so monitoring cost does not grow with distinct scores.
    """
    s = distinct_scores(spark, base_dir)
    q = F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], 10000)
    out = s.groupBy("model_id", "split").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("model_id", "split", "n", *[F.col("q")[i].alias(n) for i, n in
                                                   enumerate(["p25", "p50", "p75", "p90"])])


def top_risk_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 customers with the highest random-forest score (ties by customer id)."""
    rf = model_ids(spark, base_dir, ["random_forest"]).get("random_forest")
    s = distinct_scores(spark, base_dir).where(F.col("model_id") == F.lit(rf))
    ranked = top_k(s, [F.col("score").desc(), F.col(P.ID)], 100)
    return ranked.select("rank", P.ID, "score")


TOP_RISK_CUSTOMERS_SQL = """
SELECT (row_number() OVER (ORDER BY score DESC, customer_id))::INTEGER AS rank, customer_id, score
FROM (SELECT DISTINCT s.* FROM churn_scores s JOIN churn_models m USING (model_id)
      WHERE m.model_name = 'random_forest' AND s.score IS NOT NULL AND NOT isnan(s.score))
ORDER BY score DESC, customer_id LIMIT 100"""


def soft_vote_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the random forest and RBF SVM scores of customers scored by both."""
    ids = model_ids(spark, base_dir, ["random_forest", "rbf_svm"])
    s = distinct_scores(spark, base_dir).where(F.col("model_id").isin(list(ids.values())))
    voters = len(ids)
    out = s.groupBy(P.ID).agg(F.count(F.lit(1)).alias("k"), F.first("split").alias("split"),
                               F.avg("score").alias("score"))
    return out.where(F.col("k") == voters if voters == 2 else F.lit(False)).select(P.ID, "split", "score")


SOFT_VOTE_SCORES_SQL = """
SELECT customer_id, min(split) AS split, avg(score) AS score
FROM (SELECT DISTINCT s.* FROM churn_scores s JOIN churn_models m USING (model_id)
      WHERE m.model_name IN ('random_forest', 'rbf_svm') AND s.score IS NOT NULL AND NOT isnan(s.score))
GROUP BY customer_id HAVING count(*) = 2"""


def hard_vote_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Majority of thresholded forest, boosting and SVM votes per customer; a tie is 0."""
    reg = models(spark, base_dir).where(F.col("model_name").isin("random_forest", "gradient_boosting", "rbf_svm"))
    s = distinct_scores(spark, base_dir).join(reg.select("model_id", "threshold"), "model_id")
    vote = (F.col("score") >= F.col("threshold")).cast("int")
    out = s.groupBy(P.ID).agg(F.first("split").alias("split"), F.count(F.lit(1)).cast("int").alias("votes"),
                               F.sum(vote).cast("int").alias("yes_votes"))
    return out.select(P.ID, "split", "votes", "yes_votes",
                      (F.lit(2) * F.col("yes_votes") > F.col("votes")).cast("int").alias("prediction"))


HARD_VOTE_LABELS_SQL = """
SELECT customer_id, min(split) AS split, count(*)::INTEGER AS votes,
       sum((score >= threshold)::INTEGER)::INTEGER AS yes_votes,
       (2 * sum((score >= threshold)::INTEGER) > count(*))::INTEGER AS prediction
FROM (SELECT DISTINCT s.*, m.threshold FROM churn_scores s JOIN churn_models m USING (model_id)
      WHERE m.model_name IN ('random_forest', 'gradient_boosting', 'rbf_svm')
        AND s.score IS NOT NULL AND NOT isnan(s.score))
GROUP BY customer_id"""


# --- services and offers -----------------------------------------------------------------

def missing_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the eight core services each customer does not hold, in reporting order."""
    subs = dedupe(read_table(spark, base_dir, "subscribers").select(P.ID, *P.CORE_SERVICES), [P.ID])
    miss = B.missing_services()
    return subs.select(P.ID, miss.alias("missing"), F.size(miss).cast("int").alias("n_missing"))


def _not_held_sql(c: str) -> str:
    return f"({folded_sql(c)} IS NULL OR {folded_sql(c)} IN ({', '.join(repr(v) for v in P.NOT_HELD)}))"


_MISSING_LIST_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN {_not_held_sql(c)} THEN '{c}' END" for c in P.CORE_SERVICES) + "], lambda x: x IS NOT NULL)"

MISSING_SERVICES_SQL = f"""
SELECT customer_id, {_MISSING_LIST_SQL} AS missing, len({_MISSING_LIST_SQL})::INTEGER AS n_missing
FROM (SELECT DISTINCT * FROM subscribers)"""


def scorecard_scores(spark: SparkSession, base_dir: str, rows: DataFrame) -> tuple[DataFrame, float]:
    """``rows`` with a ``score`` column from the fixed linear scorecard, and its decision threshold."""
    weights, threshold = B.load_scorecard(read_table(spark, base_dir, "model_weights"),
                                          read_table(spark, base_dir, "churn_models"), SCORECARD_MODEL_ID)
    return rows.withColumn("score", B.scorecard_expression(rows, weights)), threshold


def retention_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    """A retention offer per customer from the scorecard probability and the services they lack."""
    subs = dedupe(read_table(spark, base_dir, "subscribers"), [P.ID])
    scored, _ = scorecard_scores(spark, base_dir, subs)
    return scored.select(P.ID, "score", B.retention_offer(F.col("score"), B.missing_services()).alias("offer"))


def score_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct subscriber scored by the scorecard with prediction and risk tier."""
    subs = dedupe(read_table(spark, base_dir, "subscribers", declared=True), [P.ID])
    scored, threshold = scorecard_scores(spark, base_dir, subs)
    return scored.select(P.ID, "score", (F.col("score") >= F.lit(threshold)).cast("int").alias("predicted"),
                         B.risk_tier(F.col("score")).alias("risk_tier"))


def score_customers_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every subscriber, write the scored table and a headered CSV copy, return the table."""
    out = new_output_dir(spark, "scored_customers")
    write_table(score_customers(spark, base_dir), f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    write_csv(table, f"{out}/csv")
    return table


def explain_customer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each attribute raises or lowers every customer's churn score against the average customer."""
    weights, _ = B.load_scorecard(read_table(spark, base_dir, "model_weights"), read_table(spark, base_dir, "churn_models"),
                                  SCORECARD_MODEL_ID)
    return B.explain_scores(dedupe(read_table(spark, base_dir, "subscribers"), [P.ID]), weights, [P.ID])


def feature_value_sql() -> str:
    """The value of the feature that row ``w`` of model_weights names, in row ``r``."""
    tenure = "coalesce(tenure::DOUBLE, 0)"
    monthly = "coalesce(monthly_charges, 0)"
    numeric = {
        "senior_citizen": "coalesce(senior_citizen::DOUBLE, 0)", "tenure": tenure, "monthly_charges": monthly,
        "total_charges": f"coalesce({decimal_sql('total_charges')}, {tenure} * {monthly})",
        "tenure_x_monthly": f"{tenure} * {monthly}",
    }
    arms = " ".join(f"WHEN w.feature = '{k}' THEN {v}" for k, v in numeric.items())
    cats = " ".join(
        f"WHEN split_part(w.feature, '=', 1) = '{c}' THEN "
        f"CASE WHEN {folded_sql('r.' + c)} = lower(substr(w.feature, strpos(w.feature, '=') + 1)) THEN 1.0 ELSE 0.0 END"
        for c in P.CANONICAL_VALUES if c != "churn")
    return f"CASE {arms} {cats} ELSE 0.0 END"


def scorecard_sql(source: str) -> str:
    """Scorecard margin over the rows of ``source``, weights read from model_weights."""
    return f"""
sc AS (SELECT r.*, 1 / (1 + exp(-(
    (SELECT weight FROM model_weights WHERE model_id = {SCORECARD_MODEL_ID} AND feature = '(intercept)')
    + (SELECT sum(w.weight * {feature_value_sql()})
       FROM model_weights w WHERE w.model_id = {SCORECARD_MODEL_ID} AND w.feature <> '(intercept)')))) AS score
  FROM {source} r)"""


EXPLAIN_CUSTOMER_SCORES_SQL = f"""WITH r AS (SELECT DISTINCT * FROM subscribers),
x AS (SELECT r.customer_id, split_part(w.feature, '=', 1) AS attribute, w.feature, w.weight, {feature_value_sql()} AS x
  FROM r, (SELECT DISTINCT feature, weight FROM model_weights WHERE model_id = {SCORECARD_MODEL_ID} AND feature <> '(intercept)') w),
m AS (SELECT feature, avg(x) FILTER (WHERE isfinite(x)) AS mean FROM x GROUP BY feature)
SELECT customer_id, attribute,
  CASE WHEN bool_and(isfinite(x)) THEN round(sum(weight * (x - mean)), 6) END AS contribution
FROM x JOIN m USING (feature) GROUP BY customer_id, attribute"""

SCORE_CUSTOMERS_BATCH_SQL = f"""WITH {scorecard_sql('(SELECT DISTINCT * FROM subscribers)')}
SELECT customer_id, score,
  (score >= (SELECT threshold FROM churn_models WHERE model_id = {SCORECARD_MODEL_ID}))::INTEGER AS predicted,
  CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier
FROM sc"""

RETENTION_OFFERS_SQL = f"""WITH {scorecard_sql('(SELECT DISTINCT * FROM subscribers)')},
m AS (SELECT customer_id, score, {_MISSING_LIST_SQL.replace('regexp_replace(', 'regexp_replace(')} AS missing FROM sc)
SELECT customer_id, score, CASE
  WHEN score > 0.7 AND len(missing) = 0 THEN 'loyalty_bonus'
  WHEN score > 0.7 AND (list_contains(missing, 'online_security') OR list_contains(missing, 'tech_support'))
    THEN 'security_support_bundle'
  WHEN score > 0.7 AND list_contains(missing, 'internet_service') THEN 'internet_upsell'
  WHEN score > 0.7 AND (list_contains(missing, 'streaming_tv') OR list_contains(missing, 'streaming_movies'))
    THEN 'entertainment_addons'
  WHEN score > 0.7 THEN 'loyalty_discount'
  WHEN score > 0.4 THEN 'engagement_followup'
  ELSE 'maintain' END AS offer
FROM m"""


# --- requests ---------------------------------------------------------------------------

REQUEST_COLUMNS = ["request_id", P.ID, "gender", "senior_citizen", "partner", "dependents", "tenure",
                   "phone_service", "multiple_lines", "internet_service", "online_security", "online_backup",
                   "device_protection", "tech_support", "streaming_tv", "streaming_movies", "contract",
                   "paperless_billing", "payment_method", "monthly_charges", "total_charges"]


def conform_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score requests in the scoring schema: canonical text, defaults, derived totals."""
    req = dedupe(read_table(spark, base_dir, "score_requests", declared=True), ["request_id"])
    return conform_churn_requests(req).select(*REQUEST_COLUMNS)


def _conform_sql() -> str:
    parts = []
    for c in REQUEST_COLUMNS:
        if c in P.CANONICAL_VALUES:
            expr = f"coalesce({canonical_sql(c, P.CANONICAL_VALUES[c], strip_sql(c))}, 'No')"
            if c == "multiple_lines":
                phone_text = canonical_sql('phone_service', P.CANONICAL_VALUES['phone_service'], strip_sql('phone_service'))
                phone = f"coalesce({phone_text}, 'No')"
                expr = f"CASE WHEN multiple_lines IS NULL AND {phone} = 'No' THEN 'No phone service' ELSE {expr} END"
        elif c in ("senior_citizen", "tenure"):
            expr = f"coalesce({c}, 0)"
        elif c == "monthly_charges":
            expr = "coalesce(monthly_charges, 0.0)"
        elif c == "total_charges":
            expr = (f"coalesce({decimal_sql('total_charges')}, "
                    "coalesce(tenure, 0)::DOUBLE * coalesce(monthly_charges, 0.0))")
        else:
            expr = c
        parts.append(f"{expr} AS {c}")
    return ",\n  ".join(parts)


CONFORM_SCORE_REQUESTS_SQL = f"""
SELECT {_conform_sql()}
FROM (SELECT DISTINCT * FROM score_requests)"""


def number_unidentified_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Temporary ids CUST_00001 upward for requests without a customer id, by arrival order.

    Arrival order is numbered with a bucketed row number: requests are counted
    per arrival hour, hour offsets come from the small per-hour table, and the
    window runs within each hour, so no task holds the whole stream.
    """
    req = dedupe(read_table(spark, base_dir, "score_requests").select("request_id", "received_at", P.ID),
                 ["request_id"])
    anon = req.where(F.col(P.ID).isNull())
    hour = F.date_trunc("hour", F.col("received_at"))
    numbered = bucketed_row_number(anon, [F.col("received_at"), F.col("request_id")], hour, name="position")
    gen = numbered.select("request_id", F.format_string("CUST_%05d", F.col("position")).alias(P.ID),
                          F.lit(True).alias("generated"))
    known = req.where(F.col(P.ID).isNotNull()).select("request_id", P.ID, F.lit(False).alias("generated"))
    return known.unionByName(gen)


NUMBER_UNIDENTIFIED_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, received_at, customer_id FROM score_requests)
SELECT request_id, customer_id, false AS generated FROM r WHERE customer_id IS NOT NULL
UNION ALL
SELECT request_id, printf('CUST_%05d', row_number() OVER (ORDER BY received_at, request_id)), true
FROM r WHERE customer_id IS NULL"""


def segment_revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue at risk per model and contract / payment segment, to target retention budgets.

    Same rule as ``revenue_at_risk`` within each segment: at-risk count times
    the segment's mean monthly charge; a null segment value is its own segment.
    """
    subs = dedupe(read_table(spark, base_dir, "subscribers").select(
        P.ID, "monthly_charges", "contract", "payment_method"), [P.ID])
    cleaned = subs.select(P.ID, "monthly_charges",
                          *[canonical_text(c, P.CANONICAL_VALUES[c]).alias(c) for c in ("contract", "payment_method")])
    joined = distinct_scores(spark, base_dir).select("model_id", P.ID, "score").join(cleaned, P.ID)
    long = joined.unpivot(["model_id", "score", "monthly_charges"], ["contract", "payment_method"],
                          "dimension", "segment")
    out = B.revenue_at_risk(long, ["model_id", "dimension", "segment"], "score", "monthly_charges")
    return out.select("model_id", "dimension", "segment", "customers", "at_risk", "mean_charge", "revenue_at_risk",
                      "potential_savings")


SEGMENT_REVENUE_AT_RISK_SQL = f"""
WITH u AS (SELECT DISTINCT customer_id, monthly_charges,
             {canonical_sql('contract', P.CANONICAL_VALUES['contract'])} AS contract,
             {canonical_sql('payment_method', P.CANONICAL_VALUES['payment_method'])} AS payment_method
           FROM (SELECT DISTINCT * FROM subscribers)),
j AS (SELECT s.model_id, s.score, u.* FROM (SELECT DISTINCT * FROM churn_scores) s JOIN u USING (customer_id)
      WHERE s.score IS NOT NULL AND NOT isnan(s.score)),
l AS (SELECT model_id, score, monthly_charges, dimension, segment
      FROM j UNPIVOT INCLUDE NULLS (segment FOR dimension IN (contract, payment_method)))
SELECT model_id, dimension, segment, count(*) AS customers, count(*) FILTER (WHERE score > 0.5) AS at_risk,
       avg(monthly_charges) AS mean_charge, count(*) FILTER (WHERE score > 0.5) * avg(monthly_charges) AS revenue_at_risk,
       0.2 * count(*) FILTER (WHERE score > 0.5) * avg(monthly_charges) AS potential_savings
FROM l GROUP BY ALL"""


def request_latency_profile(spark: SparkSession, base_dir: str, late_minutes: int = 10) -> DataFrame:
    """Arrival delay of scoring requests per channel: late arrivals and client clock skew.

    The delay is ``received_at - sent_at`` in exact microseconds; a request is
    late beyond ``late_minutes`` and skewed when it was sent after it arrived.
    The null channel is its own group.
    """
    req = dedupe(read_table(spark, base_dir, "score_requests").select("request_id", "channel", "sent_at",
                                                                     "received_at"), ["request_id"])
    # Wall-clock timestamps without a zone: the difference needs no time zone.
    delay_us = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("received_at"))
    d = req.select("channel", delay_us.alias("_us"))
    late = F.col("_us") > F.lit(late_minutes * 60 * 1_000_000)
    out = d.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests"),
        F.count_if(F.col("_us") < 0).alias("skewed_requests"), (F.avg("_us") / F.lit(1e6)).alias("mean_delay_seconds"),
        (F.max("_us") / F.lit(1e6)).alias("max_delay_seconds"))
    return out.select("channel", "requests", "late_requests", (F.col("late_requests") / F.col("requests")).alias(
        "late_share"), "skewed_requests", "mean_delay_seconds", "max_delay_seconds")


REQUEST_LATENCY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT request_id, channel, sent_at, received_at FROM score_requests),
d AS (SELECT channel, epoch_us(received_at) - epoch_us(sent_at) AS us FROM r)
SELECT channel, count(*) AS requests, count(*) FILTER (WHERE us > 600000000) AS late_requests,
       count(*) FILTER (WHERE us > 600000000) / count(*) AS late_share,
       count(*) FILTER (WHERE us < 0) AS skewed_requests, avg(us) / 1e6 AS mean_delay_seconds,
       max(us) / 1e6 AS max_delay_seconds
FROM d GROUP BY channel"""
