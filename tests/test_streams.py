"""Streaming jobs equal their batch statements and survive a restart without double counting."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from churnforge.plans import streams as ST
from tests.sqlcheck import assert_matches_sql


def test_score_stream_matches_batch(spark, odd_dir):
    assert_matches_sql(ST.score_request_stream(spark, odd_dir), ST.SCORE_REQUEST_STREAM_SQL, odd_dir)


def test_tier_counts_match_batch(spark, odd_dir):
    assert_matches_sql(ST.stream_risk_tier_counts(spark, odd_dir), ST.STREAM_RISK_TIER_COUNTS_SQL, odd_dir)


def test_streams_read_a_table_stored_as_a_folder(spark, odd_dir, tmp_path):
    for name in ("score_requests", "churn_models", "model_weights"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert_matches_sql(ST.score_request_stream(spark, folder), ST.SCORE_REQUEST_STREAM_SQL, odd_dir)
    assert_matches_sql(ST.stream_risk_tier_counts(spark, folder), ST.STREAM_RISK_TIER_COUNTS_SQL, odd_dir)


def test_restart_does_not_repeat(spark, sf_small):
    out = tempfile.mkdtemp(prefix="stream-restart-")
    first = ST.score_request_stream(spark, sf_small, out_dir=out).count()
    again = ST.score_request_stream(spark, sf_small, out_dir=out)
    assert again.count() == first
    assert again.groupBy("request_id").count().where(F.col("count") > 1).count() == 0
    counts1 = ST.stream_risk_tier_counts(spark, sf_small, out_dir=out + "/c").agg(F.sum("requests")).first()[0]
    counts2 = ST.stream_risk_tier_counts(spark, sf_small, out_dir=out + "/c").agg(F.sum("requests")).first()[0]
    assert counts1 == counts2 == first


def test_request_times_ignore_session_time_zone(spark, odd_dir):
    from churnforge.plans import scoring as S

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(S.request_latency_profile(spark, odd_dir), S.REQUEST_LATENCY_PROFILE_SQL, odd_dir)
        assert_matches_sql(S.number_unidentified_requests(spark, odd_dir), S.NUMBER_UNIDENTIFIED_REQUESTS_SQL,
                           odd_dir)
        assert_matches_sql(ST.score_request_stream(spark, odd_dir), ST.SCORE_REQUEST_STREAM_SQL, odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_customer_records_match_batch_in_any_file_order(spark, odd_dir, tmp_path):
    assert_matches_sql(ST.current_customer_risk(spark, odd_dir), ST.CURRENT_CUSTOMER_RISK_SQL, odd_dir)
    for name in ("churn_models", "model_weights"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    requests = spark.read.parquet(f"{odd_dir}/score_requests.parquet").withColumn("part", F.abs(F.hash("sent_at", "request_id")) % 2)
    folder, out = str(tmp_path), f"{tmp_path}/out"
    for part in range(2):  # the second run starts from the checkpoint of the first
        requests.where(F.col("part") == part).drop("part").write.mode("append").parquet(f"{folder}/score_requests.parquet")
        found = ST.current_customer_risk(spark, folder, out_dir=out)
    assert_matches_sql(found, ST.CURRENT_CUSTOMER_RISK_SQL, odd_dir)
    assert_matches_sql(ST.current_customer_risk(spark, folder, out_dir=out), ST.CURRENT_CUSTOMER_RISK_SQL, odd_dir)


def test_weekly_scores(spark, odd_dir, tmp_path):
    scores = ST.score_request_stream(spark, odd_dir).toPandas()
    scores["week"] = scores.received_at.dt.to_period("W-SUN").dt.start_time.dt.date
    found = ST.weekly_score_drift(spark, odd_dir, out_dir=f"{tmp_path}/out").toPandas().set_index("week_start")
    assert set(found.index) == set(scores.week)
    for week, own in scores.groupby("week"):
        row, n = found.loc[week], len(own)
        assert row.requests == n
        for tier in ("high", "medium", "low"):
            assert abs(row[f"{tier}_share"] - (own.risk_tier == tier).mean()) < 1e-12
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (own.score == row[name]).any()
            assert abs((own.score <= row[name]).sum() - math.ceil(p * n)) <= max(1, 0.01 * n)
    again = ST.weekly_score_drift(spark, odd_dir, out_dir=f"{tmp_path}/out")
    assert again.agg(F.sum("requests")).first()[0] == len(scores)
