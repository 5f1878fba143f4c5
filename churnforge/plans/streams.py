"""Streaming jobs: score requests as they arrive, and keep tier counts, weekly scores and customers' risk up to date.

Each runs the stream to the end of the available files (``availableNow``) and
returns the result read back from the sink, so it can be checked against a
batch computation over the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnforge.operators.business import load_scorecard
from churnforge.plans.scoring import SCORECARD_MODEL_ID, scorecard_sql
from churnforge.session import new_output_dir
from churnforge.sources.tables import read_table
from churnforge.streaming import requests as R


def _scorecard(spark: SparkSession, base_dir: str) -> tuple[dict, float]:
    return load_scorecard(read_table(spark, base_dir, "model_weights"), read_table(spark, base_dir, "churn_models"),
                          SCORECARD_MODEL_ID)


def score_request_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the request stream with the scorecard into an append-only sink; return the sink."""
    weights, threshold = _scorecard(spark, base_dir)
    out = out_dir or new_output_dir(spark, "scored_requests")
    scored = R.scored_requests(R.request_stream(spark, base_dir), weights, threshold)
    R.start_scoring(scored, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def stream_risk_tier_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of scored requests per channel and risk tier over the request stream."""
    weights, threshold = _scorecard(spark, base_dir)
    out = out_dir or new_output_dir(spark, "stream_tier_counts")
    scored = R.scored_requests(R.request_stream(spark, base_dir), weights, threshold)
    for q in R.start_tier_counts(scored, f"{out}/result", f"{out}/checkpoint"):
        q.awaitTermination()
    return R.tier_counts_result(spark, f"{out}/result")


def weekly_score_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly score quartiles and risk tier shares of the request stream, to see when incoming customers drift."""
    weights, threshold = _scorecard(spark, base_dir)
    out = out_dir or new_output_dir(spark, "weekly_scores")
    scored = R.scored_requests(R.request_stream(spark, base_dir), weights, threshold)
    R.start_snapshots(R.weekly_scores(scored), f"{out}/result", f"{out}/checkpoint").awaitTermination()
    return R.latest_snapshot(spark, f"{out}/result")


def current_customer_risk(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One up-to-date churn risk record for each customer in the request stream, with the action to take."""
    weights, threshold = _scorecard(spark, base_dir)
    out = out_dir or new_output_dir(spark, "customer_risk")
    scored = R.scored_requests(R.request_stream(spark, base_dir), weights, threshold)
    R.start_customer_records(scored, f"{out}/result", f"{out}/checkpoint").awaitTermination()
    return R.customer_records(spark, f"{out}/result")


SCORE_REQUEST_STREAM_SQL = f"""WITH {scorecard_sql('(SELECT DISTINCT * FROM score_requests)')}
SELECT request_id, received_at, customer_id, score,
  (score >= (SELECT threshold FROM churn_models WHERE model_id = {SCORECARD_MODEL_ID}))::INTEGER AS predicted,
  CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier
FROM sc"""

STREAM_RISK_TIER_COUNTS_SQL = f"""WITH {scorecard_sql('(SELECT DISTINCT * FROM score_requests)')}
SELECT channel, CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS tier,
  count(*) AS requests, count(DISTINCT customer_id) AS distinct_customers, avg(score) AS mean_score
FROM sc GROUP BY ALL"""

CURRENT_CUSTOMER_RISK_SQL = f"""WITH {scorecard_sql('(SELECT DISTINCT * FROM score_requests)')},
latest AS (
  SELECT customer_id, count(*) OVER customer AS requests, request_id, received_at, score,
    max(score) OVER customer AS highest_score,
    row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) AS place
  FROM sc WHERE customer_id IS NOT NULL WINDOW customer AS (PARTITION BY customer_id)
)
SELECT customer_id, requests, request_id, received_at, score,
  CASE WHEN score >= 0.7 THEN 'high' WHEN score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_tier,
  CASE WHEN score >= 0.7 THEN 'retention_offer' WHEN score >= 0.4 THEN 'engagement_campaign'
       ELSE 'maintain_service' END AS action, highest_score
FROM latest WHERE place = 1"""
