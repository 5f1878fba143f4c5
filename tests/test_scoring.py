"""Scoring and business jobs agree with their SQL statements; operators keep their rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from churnforge.plans import scoring as S
from tests.sqlcheck import assert_matches_sql

CASES = [
    ("risk_tiers", S.risk_tiers, S.RISK_TIERS_SQL),
    ("revenue_at_risk", S.revenue_at_risk, S.REVENUE_AT_RISK_SQL),
    ("risk_profile", S.risk_profile, S.RISK_PROFILE_SQL),
    ("positive_class_score", S.positive_class_score, S.POSITIVE_CLASS_SCORE_SQL),
    ("top_risk_customers", S.top_risk_customers, S.TOP_RISK_CUSTOMERS_SQL),
    ("soft_vote_scores", S.soft_vote_scores, S.SOFT_VOTE_SCORES_SQL),
    ("hard_vote_labels", S.hard_vote_labels, S.HARD_VOTE_LABELS_SQL),
    ("missing_services", S.missing_services, S.MISSING_SERVICES_SQL),
    ("score_customers_batch", S.score_customers_batch, S.SCORE_CUSTOMERS_BATCH_SQL),
    ("explain_customer_scores", S.explain_customer_scores, S.EXPLAIN_CUSTOMER_SCORES_SQL),
    ("retention_offers", S.retention_offers, S.RETENTION_OFFERS_SQL),
    ("conform_score_requests", S.conform_score_requests, S.CONFORM_SCORE_REQUESTS_SQL),
    ("number_unidentified_requests", S.number_unidentified_requests, S.NUMBER_UNIDENTIFIED_REQUESTS_SQL),
    ("segment_revenue_at_risk", S.segment_revenue_at_risk, S.SEGMENT_REVENUE_AT_RISK_SQL),
    ("request_latency_profile", S.request_latency_profile, S.REQUEST_LATENCY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, name, job, sql, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(job(spark, base), sql, base)


SCORES = [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.35, 0.2, 0.1, 0.1]


def test_numbering_past_five_digits(spark):
    from churnforge.operators.relational import bucketed_row_number
    df = spark.range(0, 100_500).select(F.col("id"), (F.col("id") % 7).alias("b"))
    out = bucketed_row_number(df, [F.col("id")], F.floor(F.col("id") / 1000), name="pos")
    assert out.where(F.col("pos") != F.col("id") + 1).count() == 0
    last = out.select(F.format_string("CUST_%05d", F.max("pos")).alias("x")).first()["x"]
    assert last == "CUST_100500"


def test_approx_quartiles_within_rank_error(spark, sf_mid):
    import math

    import duckdb

    out = {(r["model_id"], r["split"]): r for r in S.approx_score_quartiles(spark, sf_mid).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""SELECT model_id, split, list(score ORDER BY score) FROM
        (SELECT DISTINCT * FROM '{sf_mid}/churn_scores.parquet') WHERE score IS NOT NULL AND NOT isnan(score)
        GROUP BY ALL""").fetchall()
    for model_id, split, scores in rows:
        r = out[(model_id, split)]
        n = len(scores)
        assert r["n"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(scores) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
