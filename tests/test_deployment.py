"""Saved models: the register, their ranking, and scoring a stream while the model changes."""

from __future__ import annotations

import pytest
from churnforge.operators.clean import clean_churn_columns


def test_both_texts_for_a_missing_line_become_no(spark):
    names = ["multiple_lines", "online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
    rows = [[" No phone SERVICE"] * 7, ["no internet service\t"] * 7, ["Yes"] * 7, ["other"] * 7]
    found = clean_churn_columns(spark.createDataFrame(rows, names)).collect()
    assert [set(r) for r in found] == [{"No"}, {"No"}, {"Yes"}, {None}]
