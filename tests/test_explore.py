"""Explore jobs agree with their SQL statements, on regular and on dirty tables."""

from __future__ import annotations

import pytest

from churnforge.plans import explore as E
from tests.sqlcheck import assert_matches_sql

CASES = [
    ("load_subscribers", E.load_subscribers, E.LOAD_SUBSCRIBERS_SQL),
    ("filter_subscribers", E.filter_subscribers, E.FILTER_SUBSCRIBERS_SQL),
    ("profile_columns", E.profile_columns, E.PROFILE_COLUMNS_SQL),
    ("describe_numeric", E.describe_numeric, E.DESCRIBE_NUMERIC_SQL),
    ("describe_categorical", E.describe_categorical, E.DESCRIBE_CATEGORICAL_SQL),
    ("binary_flag_summary", E.binary_flag_summary, E.BINARY_FLAG_SUMMARY_SQL),
    ("text_value_counts", E.text_value_counts, E.TEXT_VALUE_COUNTS_SQL),
    ("duplicate_row_counts", E.duplicate_row_counts, E.DUPLICATE_ROW_COUNTS_SQL),
    ("class_balance", E.class_balance, E.CLASS_BALANCE_SQL),
    ("column_domains", E.column_domains, E.COLUMN_DOMAINS_SQL),
    ("headline_kpis", E.headline_kpis, E.HEADLINE_KPIS_SQL),
    ("segment_churn_kpis", E.segment_churn_kpis, E.SEGMENT_CHURN_KPIS_SQL),
    ("churn_crosstab", E.churn_crosstab, E.CHURN_CROSSTAB_SQL),
    ("churn_share_within_segment", E.churn_share_within_segment, E.CHURN_SHARE_WITHIN_SEGMENT_SQL),
    ("top_churn_segments", E.top_churn_segments, E.TOP_CHURN_SEGMENTS_SQL),
    ("mean_by_churn", E.mean_by_churn, E.MEAN_BY_CHURN_SQL),
    ("equal_width_histograms", E.equal_width_histograms, E.EQUAL_WIDTH_HISTOGRAMS_SQL),
    ("box_plot_stats", E.box_plot_stats, E.BOX_PLOT_STATS_SQL),
    ("rounded_step_histograms", E.rounded_step_histograms, E.ROUNDED_STEP_HISTOGRAMS_SQL),
    ("churn_density_curves", E.churn_density_curves, E.CHURN_DENSITY_CURVES_SQL),
    ("charge_tenure_density_grid", E.charge_tenure_density_grid, E.CHARGE_TENURE_DENSITY_GRID_SQL),
    ("numeric_correlation_matrix", E.numeric_correlation_matrix, E.NUMERIC_CORRELATION_MATRIX_SQL),
    ("churn_target_correlation", E.churn_target_correlation, E.CHURN_TARGET_CORRELATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_job_matches_sql(spark, name, job, sql, which, odd_dir, sf_mid):
    base = odd_dir if which == "odd" else sf_mid
    assert_matches_sql(job(spark, base), sql, base)
